-- uses: labelled_history
SELECT
    job_role,
    count(DISTINCT job_posting_sk) AS total_postings,
    count(DISTINCT job_posting_sk) FILTER (is_remote) AS remote_postings,
    (20000 * remote_postings + total_postings) // (2 * total_postings) / 100 AS remote_percentage
FROM labelled_history WHERE job_role <> 'Other'
GROUP BY job_role ORDER BY remote_percentage DESC, job_role
