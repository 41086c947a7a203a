-- uses: restated_history
WITH a AS (SELECT job_posting_sk, job_title, min_salary, max_salary, is_remote FROM posting_history),
b AS (SELECT job_posting_sk, job_title, min_salary, max_salary, is_remote FROM restated_history)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM a EXCEPT FROM b)
UNION ALL
SELECT 'b_minus_a', * FROM (FROM b EXCEPT FROM a)
