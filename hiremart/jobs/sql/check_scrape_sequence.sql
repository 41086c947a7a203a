SELECT
    *,
    timezone('UTC', source_ingest_timestamp)::DATE AS scrape_date,
    lag(scrape_date) OVER (PARTITION BY search_query ORDER BY source_ingest_timestamp) AS previous_scrape_date
FROM (SELECT DISTINCT search_query, source_ingest_timestamp FROM job_sightings)
WHERE source_ingest_timestamp IS NOT NULL
QUALIFY scrape_date - previous_scrape_date <> 1
