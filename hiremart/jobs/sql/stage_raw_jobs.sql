-- uses: converted_jobs
SELECT * EXCLUDE (job) FROM converted_jobs
