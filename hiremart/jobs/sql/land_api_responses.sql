-- uses: landed_responses
SELECT
    object_key,
    run_id,
    fetched_at AS source_ingest_timestamp,
    array_to_string(list_sort(list_distinct(json_keys(document) || ['metadata'])), ',') AS top_level_keys,
    CASE WHEN json_type(document, '$.data') = 'ARRAY' THEN json_array_length(document, '$.data')::INT END AS job_count
FROM landed_responses
