-- uses: posting_skills
WITH tags AS (SELECT *, count(*) OVER (PARTITION BY skill_name) AS postings FROM posting_skills)
SELECT
    a.skill_name AS skill_a, b.skill_name AS skill_b,
    count(*) AS postings_both, a.postings AS postings_a, b.postings AS postings_b,
    count(*) * (SELECT count(DISTINCT job_posting_sk) FROM posting_history) / (a.postings * b.postings) AS lift
FROM tags AS a JOIN tags AS b ON a.job_posting_sk = b.job_posting_sk AND a.skill_name < b.skill_name
GROUP BY a.skill_name, b.skill_name, a.postings, b.postings
