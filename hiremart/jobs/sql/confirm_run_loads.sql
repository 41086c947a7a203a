-- uses: stream_load_confirmation
SELECT
    run_id,
    CASE
        WHEN bool_or(file.status = 'missing') THEN 'incomplete'
        WHEN bool_or(file.status = 'late') THEN 'timed_out'
        ELSE 'complete'
    END AS status,
    count(filename) AS expected_files,
    count(loaded_at) AS loaded_files,
    coalesce(list(filename ORDER BY filename) FILTER (file.status = 'missing'), []) AS missing_files
FROM reported_files LEFT JOIN stream_load_confirmation AS file USING (run_id)
WHERE filenames IS NOT NULL GROUP BY run_id
UNION ALL BY NAME
SELECT run_id, 'failed' AS status FROM reported_files WHERE filenames IS NULL
