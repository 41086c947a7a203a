SELECT * FROM (
    SELECT
        unnest([
            CASE WHEN min_salary <= 0 THEN 'min_positive' END,
            CASE WHEN max_salary NOT BETWEEN 1 AND 1000000 THEN 'max_in_range' END,
            CASE WHEN min_salary > max_salary THEN 'min_not_above_max' END,
            CASE WHEN job_posted_at > timezone('UTC', source_ingest_timestamp) THEN 'posted_before_scrape' END
        ]) AS rule,
        file_name, job_id, min_salary, max_salary, job_posted_at, source_ingest_timestamp
    FROM job_sightings
)
WHERE rule IS NOT NULL
