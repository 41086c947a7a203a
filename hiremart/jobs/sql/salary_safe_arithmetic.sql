SELECT
    file_name, job_id, min_salary, max_salary,
    ifnull(min_salary, 0) + ifnull(max_salary, 0) AS salary_sum,
    ifnull(max_salary, 0) - ifnull(min_salary, 0) AS salary_spread,
    max_salary::DOUBLE / nullif(min_salary, 0) AS salary_ratio
FROM job_sightings
