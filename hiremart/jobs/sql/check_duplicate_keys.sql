-- uses: latest_posting_state
SELECT 'unique_grain' AS check_name, job_uid, employer_name, source_ingest_timestamp, count(*) AS n_records
FROM job_sightings GROUP BY ALL HAVING n_records > 1
UNION ALL BY NAME
SELECT 'unique_uid' AS check_name, job_uid, count(*) AS n_records
FROM latest_posting_state WHERE job_uid IS NOT NULL GROUP BY ALL HAVING n_records > 1
