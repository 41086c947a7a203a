-- uses: posting_skills, next_posting_skills
SELECT *, 'added' AS change FROM (FROM next_posting_skills EXCEPT FROM posting_skills)
UNION ALL
SELECT *, 'removed' FROM (FROM posting_skills EXCEPT FROM next_posting_skills)
