-- uses: reported_files
SELECT run_id, filename, min(load_timestamp) AS loaded_at, CASE
    WHEN loaded_at IS NULL THEN 'missing'
    WHEN loaded_at > timezone('UTC', finished_at) + INTERVAL 600 SECOND THEN 'late'
    ELSE 'on_time'
END AS status
FROM (SELECT run_id, finished_at, unnest(filenames) AS filename FROM reported_files)
LEFT JOIN raw_jobs USING (filename)
GROUP BY run_id, filename, finished_at
