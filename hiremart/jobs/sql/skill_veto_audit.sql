-- uses: posting_history, description_hits, dim_skills
SELECT
    skill_name,
    count(DISTINCT job_posting_sk) FILTER (match_type = 'standard') AS standard_hits,
    count(DISTINCT job_posting_sk) FILTER (match_type = 'contextual') AS contextual_hits,
    count(DISTINCT job_posting_sk) AS any_hits,
    count(DISTINCT job_posting_sk) FILTER (NOT vetoed_whole) AS kept_whole,
    count(DISTINCT job_posting_sk) FILTER (NOT vetoed_anywhere) AS kept_contains
FROM dim_skills LEFT JOIN (FROM posting_history JOIN description_hits USING (job_description)) USING (skill_name)
GROUP BY ALL
