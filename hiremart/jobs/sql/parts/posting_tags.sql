-- uses: posting_history, description_hits
SELECT DISTINCT job_posting_sk, skill_name
FROM posting_history JOIN description_hits USING (job_description)
WHERE NOT vetoed_whole
