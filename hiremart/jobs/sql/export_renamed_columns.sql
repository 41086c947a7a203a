SELECT
    source_ingest_timestamp AS scraped_at,
    COLUMNS('^(search_query|job_id)$') AS 'stg_\1_v1',
    job_uid AS posting_uid,
    COLUMNS('^(job_(?:title|publisher|city|state|country|posted_at)|employ.*|.*salary.*|is_remote)$') AS 'stg_\1_v1'
FROM job_sightings
