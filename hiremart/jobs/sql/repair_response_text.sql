-- uses: response_documents
WITH jobs AS (
    SELECT
        request_id,
        unnest(range(json_array_length(document, '$.data')::BIGINT))::INT AS "position",
        unnest(json_extract(document, '$.data[*]')) AS job,
        unnest(json_extract(traced_document, '$.data[*]')) AS traced_job
    FROM response_documents
)
SELECT
    request_id,
    "position",
    CASE WHEN json_type(job, '$.job_title') = 'VARCHAR' THEN job ->> 'job_title' END AS job_title,
    CASE WHEN json_type(job, '$.job_description') = 'VARCHAR' THEN job ->> 'job_description' END AS job_description,
    (
        SELECT coalesce(sum(len(regexp_extract_all(node.atom::VARCHAR, '<lone half>'))), 0)
        FROM json_tree(traced_job) AS node
    )::INT AS replacements
FROM jobs
