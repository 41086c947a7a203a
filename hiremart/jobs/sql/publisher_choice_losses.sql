-- uses: posting_history
SELECT
    job_publisher,
    count(*) AS history_rows,
    count(*) FILTER (listings > 1) AS contested,
    count(any_city) - count(job_city) AS lost_job_city,
    count(any_salary) - count(min_salary) AS lost_min_salary,
    count(any_flag) - count(is_remote) AS lost_is_remote
FROM posting_history AS winner, LATERAL (
    SELECT count(*) AS listings, max(job_city) AS any_city, max(min_salary) AS any_salary, max(is_remote) AS any_flag
    FROM job_sightings
    WHERE job_uid IS NOT DISTINCT FROM winner.job_uid
        AND employer_name IS NOT DISTINCT FROM winner.employer_name
        AND source_ingest_timestamp IS NOT DISTINCT FROM winner.scraped_at
)
GROUP BY ALL
