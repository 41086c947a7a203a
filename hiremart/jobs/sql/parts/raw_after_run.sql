-- uses: landed_responses
SELECT * FROM raw_jobs
UNION ALL BY NAME
SELECT object_key AS filename, fetched_at AS source_ingest_timestamp, document::VARCHAR AS raw_data
FROM landed_responses WHERE object_key NOT IN (SELECT filename FROM raw_jobs)
