-- uses: latest_posting_state, title_roles
SELECT job_posting_sk, job_role, job_state, (min_salary + max_salary)::DOUBLE / 2 AS pay
FROM latest_posting_state JOIN title_roles ON title IS NOT DISTINCT FROM job_title
WHERE salary_period = 'YEAR' AND min_salary IS NOT NULL AND max_salary IS NOT NULL
