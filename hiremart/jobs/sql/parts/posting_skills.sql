-- uses: posting_tags, dim_skills
SELECT * FROM posting_tags WHERE skill_name IN (SELECT skill_name FROM dim_skills)
