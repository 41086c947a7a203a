-- uses: response_documents
SELECT
    *,
    strftime(timezone('UTC', fetched_at), 'raw/jobs/ingest_date=%Y-%m-%d/') || replace(lower(search_query), ' ', '_')
        || strftime(timezone('UTC', fetched_at), '_%Y%m%d_%H%M%S.json') AS object_key
FROM response_documents WHERE is_usable
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY fetched_at DESC, request_id DESC) = 1
