WITH bodies AS (
    SELECT *, try_cast(reply AS JSON) AS envelope,
        CASE WHEN json_type(envelope, '$.body') = 'VARCHAR' THEN try_cast(envelope ->> 'body' AS JSON) END AS body
    FROM run_manifests
)
SELECT run_id, finished_at, CASE WHEN json_type(body, '$.objects') = 'ARRAY' THEN list_distinct(
    [name ->> '$' FOR name IN json_extract(body, '$.objects[*]') IF json_type(name) = 'VARCHAR']
) END AS filenames
FROM bodies
