-- uses: raw_job_elements
SELECT
    field.key AS field_name,
    CASE field.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
        ELSE lower(field.type)
    END AS json_type,
    count(*) AS occurrences,
    min(source_ingest_timestamp) AS first_seen_at,
    max(source_ingest_timestamp) AS last_seen_at,
    field.key IN (
        'job_id', 'job_uid', 'job_title', 'job_publisher', 'employer_name', 'job_description', 'job_city', 'job_state',
        'job_country', 'job_min_salary', 'job_max_salary', 'job_salary_string', 'job_salary_period',
        'job_posted_at_datetime_utc', 'job_employment_type', 'job_is_remote', 'job_apply_link'
    ) AS is_staged
FROM raw_job_elements, json_each(job) AS field
WHERE json_type(job) = 'OBJECT'
GROUP BY ALL
