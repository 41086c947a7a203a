-- uses: converted_jobs
SELECT column_name, value, count(*) AS jobs, count(DISTINCT file_name) AS files
FROM (
    UNPIVOT (
        SELECT
            file_name,
            CASE WHEN min_salary IS NULL THEN job ->> 'job_min_salary' END AS min_salary,
            CASE WHEN max_salary IS NULL THEN job ->> 'job_max_salary' END AS max_salary,
            CASE WHEN job_posted_at IS NULL THEN job ->> 'job_posted_at_datetime_utc' END AS job_posted_at,
            CASE WHEN is_remote IS NULL THEN job ->> 'job_is_remote' END AS is_remote
        FROM converted_jobs
    ) ON COLUMNS(* EXCLUDE (file_name)) INTO NAME column_name VALUE value
)
GROUP BY ALL
