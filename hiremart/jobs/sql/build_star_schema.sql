-- uses: job_sightings = stage_raw_jobs, snapshot_fact, skill_bridge, dim_skills
SELECT 'stage_raw_jobs' AS table_name, 'staging' AS layer, count(*) AS row_count, NULL::BIGINT AS postings
FROM job_sightings
UNION ALL SELECT 'posting_history', 'intermediate', count(*), count(DISTINCT job_posting_sk) FROM posting_history
UNION ALL SELECT 'dim_employer', 'marts', count(*), NULL FROM dim_employer
UNION ALL SELECT 'dim_location', 'marts', count(*), NULL FROM dim_location
UNION ALL SELECT 'dim_skills', 'marts', count(*), NULL FROM dim_skills
UNION ALL SELECT 'skill_bridge', 'marts', count(*), count(DISTINCT job_posting_sk) FROM skill_bridge
UNION ALL SELECT 'snapshot_fact', 'marts', count(*), count(DISTINCT job_posting_sk) FROM snapshot_fact
