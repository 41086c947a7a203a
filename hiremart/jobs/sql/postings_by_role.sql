-- uses: labelled_history
SELECT job_role, count(DISTINCT job_posting_sk) AS total_postings
FROM labelled_history WHERE job_role <> 'Other'
GROUP BY ALL ORDER BY total_postings DESC, job_role
