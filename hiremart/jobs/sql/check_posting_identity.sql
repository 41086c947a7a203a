SELECT
    job_uid, employer_name, column_name,
    count(DISTINCT value) AS distinct_values, min(value) AS lowest, max(value) AS highest
FROM (UNPIVOT job_sightings ON job_title, job_city, job_state, job_country INTO NAME column_name VALUE value)
GROUP BY ALL HAVING distinct_values > 1
