SELECT *, most_recent IS NULL OR timezone('UTC', most_recent)::DATE < timezone('UTC', threshold)::DATE AS stale_by_date
FROM (
    SELECT
        search_query,
        max(source_ingest_timestamp) AS most_recent,
        max(most_recent) OVER () - INTERVAL 24 HOUR AS threshold
    FROM job_sightings GROUP BY search_query
)
WHERE most_recent IS NULL OR most_recent < threshold
