-- uses: labelled_history, posting_skills, postings_by_role
SELECT
    skill_name,
    job_role,
    count(DISTINCT job_posting_sk) AS jobs_pr_skill,
    total_postings AS jobs_pr_title,
    (20000 * jobs_pr_skill + total_postings) // (2 * total_postings) / 100 AS skill_percentage
FROM labelled_history JOIN posting_skills USING (job_posting_sk) JOIN postings_by_role USING (job_role)
GROUP BY skill_name, job_role, total_postings
