-- uses: posting_history
SELECT
    count(*) AS job_uids,
    count(*) FILTER (len(employers) > 1) AS colliding_uids,
    colliding_uids / nullif(job_uids, 0) AS multiple_employer_rate,
    100 * colliding_uids > 3 * job_uids AS exceeds_limit
FROM (
    SELECT list(DISTINCT employer_name) AS employers FROM posting_history
    WHERE job_uid || employer_name IS NOT NULL GROUP BY job_uid
)
