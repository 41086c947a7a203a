-- uses: posting_skills
WITH RECURSIVE total AS (SELECT count(DISTINCT job_posting_sk) FROM posting_history),
members (job_posting_sk, skills) AS (
    SELECT job_posting_sk, [skill_name] FROM posting_skills
    UNION ALL
    SELECT job_posting_sk, list_append(skills, skill_name)
    FROM members JOIN posting_skills USING (job_posting_sk)
    WHERE skill_name > skills[-1]
    QUALIFY 50 * count(*) OVER (PARTITION BY skills, skill_name) >= (FROM total)
)
SELECT skills, len(skills)::INT AS set_size, count(*) AS postings, count(*) / (FROM total) AS support
FROM members WHERE len(skills) > 1 GROUP BY skills
