-- uses: latest_posting_state
WITH bounds AS (
    SELECT job_posting_sk, min(scraped_at) AS lower_bound, max(scraped_at) AS upper_bound
    FROM posting_history GROUP BY ALL
)
SELECT
    job_posting_sk, employer_name, job_title, job_city, lower_bound, upper_bound,
    lead(lower_bound) OVER opening AS next_lower_bound
FROM latest_posting_state JOIN bounds USING (job_posting_sk)
WINDOW opening AS (PARTITION BY employer_name, job_title, job_city ORDER BY lower_bound, upper_bound, job_posting_sk)
QUALIFY lower_bound IS NULL
    OR (lead(job_posting_sk) OVER opening IS NOT NULL AND (next_lower_bound IS NULL OR next_lower_bound < upper_bound))
