WITH documents AS (SELECT *, try_cast(raw_data AS JSON) AS document FROM raw_jobs)
SELECT
    filename AS file_name, source_ingest_timestamp, load_timestamp, document ->> '$.parameters.query' AS search_query,
    unnest(json_extract(document, '$.data[*]')) AS job
FROM documents
