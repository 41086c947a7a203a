-- uses: skill_lookup = next_taxonomy, skill_exclusions = next_exclusions, posting_skills
SELECT * FROM posting_skills
