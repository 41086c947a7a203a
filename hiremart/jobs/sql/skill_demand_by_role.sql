-- uses: skill_share_by_role
SELECT
    skill_name AS skill,
    coalesce(max(skill_percentage) FILTER (job_role = 'Data Engineer'), 0) AS data_engineer,
    coalesce(max(skill_percentage) FILTER (job_role = 'Analytics Engineer'), 0) AS analytics_engineer,
    coalesce(max(skill_percentage) FILTER (job_role = 'BI Engineer'), 0) AS bi_engineer
FROM skill_share_by_role
GROUP BY ALL ORDER BY data_engineer DESC, analytics_engineer DESC, bi_engineer DESC, skill
