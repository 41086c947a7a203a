WITH counts AS (
    SELECT
        job_publisher,
        count(*) AS group_rows,
        count(DISTINCT COLUMNS(['min_salary', 'max_salary', 'salary_period', 'employment_type', 'is_remote']))
    FROM job_sightings GROUP BY job_publisher
)
SELECT job_publisher, column_name, CASE variety WHEN 0 THEN 'no_value' ELSE 'constant' END AS problem, group_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (job_publisher, group_rows)) INTO NAME column_name VALUE variety)
WHERE variety < 2
