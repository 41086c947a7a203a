-- uses: raw_job_elements
SELECT
    job, file_name, source_ingest_timestamp, load_timestamp, search_query,
    job ->> 'job_id' AS job_id, job ->> 'job_uid' AS job_uid, job ->> 'job_title' AS job_title,
    job ->> 'job_publisher' AS job_publisher, job ->> 'employer_name' AS employer_name,
    job ->> 'job_description' AS job_description,
    job ->> 'job_city' AS job_city, job ->> 'job_state' AS job_state, job ->> 'job_country' AS job_country,
    CASE WHEN json_type(job, '$.job_min_salary') = 'DOUBLE'
        OR regexp_full_match(job ->> 'job_min_salary', '[+-]?(\d+\.?\d*|\.\d+)')
        THEN try_cast(job ->> 'job_min_salary' AS DECIMAL(38, 0)) END AS min_salary,
    CASE WHEN json_type(job, '$.job_max_salary') = 'DOUBLE'
        OR regexp_full_match(job ->> 'job_max_salary', '[+-]?(\d+\.?\d*|\.\d+)')
        THEN try_cast(job ->> 'job_max_salary' AS DECIMAL(38, 0)) END AS max_salary,
    job ->> 'job_salary_string' AS salary_range, job ->> 'job_salary_period' AS salary_period,
    try_cast(regexp_extract(
        job ->> 'job_posted_at_datetime_utc', '^(\d{4}-\d\d-\d\d([T ][\d:.]+)?)(Z|[+-][\d:]+)?$', 1
    ) AS TIMESTAMP) AS job_posted_at,
    job ->> 'job_employment_type' AS employment_type,
    CASE job ->> 'job_is_remote' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_remote,
    job ->> 'job_apply_link' AS job_apply_link
FROM raw_job_elements
