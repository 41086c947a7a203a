-- uses: posting_spans
SELECT job_role, count(*) AS postings, avg(days) AS avg_days, median(days) AS median_days, max(days)::INT AS max_days
FROM (
    SELECT DISTINCT job_posting_sk, job_role, last_day - first_day AS days
    FROM labelled_history JOIN posting_spans USING (job_posting_sk) WHERE job_role <> 'Other'
)
GROUP BY ALL
