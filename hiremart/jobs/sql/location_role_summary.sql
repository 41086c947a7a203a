-- uses: labelled_history
WITH tracked AS (SELECT * FROM labelled_history WHERE job_role <> 'Other'),
levels (level, job_country, job_state, job_city, job_role, job_posting_sk, employer) AS (
    SELECT 'city', country, state, city, job_role, job_posting_sk, employer FROM tracked
    UNION ALL SELECT 'state', country, state, NULL, job_role, job_posting_sk, employer FROM tracked
    UNION ALL SELECT 'country', country, NULL, NULL, job_role, job_posting_sk, employer FROM tracked
)
SELECT
    level, job_country, job_state, job_city, job_role,
    count(DISTINCT job_posting_sk) AS postings, count(DISTINCT employer) AS employers
FROM levels GROUP BY ALL
