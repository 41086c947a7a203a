-- uses: title_roles
SELECT
    timezone('UTC', source_ingest_timestamp)::DATE AS scrape_date,
    job_role,
    count(DISTINCT (job_uid, employer_name)) AS postings,
    count(DISTINCT (job_uid, employer_name)) FILTER (is_remote) AS remote_postings
FROM job_sightings JOIN title_roles ON title IS NOT DISTINCT FROM job_title
WHERE source_ingest_timestamp IS NOT NULL GROUP BY ALL
