SELECT
    timezone('UTC', source_ingest_timestamp)::DATE AS scrape_date,
    count(*) FILTER (is_late) AS late_rows,
    count(DISTINCT (job_uid, employer_name, source_ingest_timestamp)) FILTER (NOT is_late) AS rows_before,
    count(DISTINCT (job_uid, employer_name, source_ingest_timestamp)) AS rows_after
FROM (
    SELECT *, load_timestamp > timezone('UTC', source_ingest_timestamp) + INTERVAL 24 HOUR AS is_late FROM job_sightings
)
GROUP BY ALL HAVING late_rows > 0
