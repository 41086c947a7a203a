-- uses: posting_history
SELECT * FROM posting_history
QUALIFY row_number() OVER (PARTITION BY job_posting_sk ORDER BY scraped_at DESC NULLS LAST, job_uid, employer_name) = 1
