-- uses: labelled_history
SELECT job_title, job_role, count(DISTINCT job_posting_sk) AS postings FROM labelled_history GROUP BY ALL
