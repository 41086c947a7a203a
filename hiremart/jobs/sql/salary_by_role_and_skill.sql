-- uses: yearly_pay, posting_skills
SELECT
    job_role, skill_name, count(*) AS postings, median(pay) AS median_pay, role_median_pay,
    median_pay - role_median_pay AS pay_difference
FROM (SELECT *, median(pay) OVER (PARTITION BY job_role) AS role_median_pay FROM yearly_pay WHERE job_role <> 'Other')
JOIN posting_skills USING (job_posting_sk)
GROUP BY job_role, skill_name, role_median_pay
