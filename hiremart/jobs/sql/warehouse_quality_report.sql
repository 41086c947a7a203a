-- uses: snapshot_fact, skill_bridge, dim_skills, check_location_coverage, uid_collision_rate
WITH null_counts (table_name, column_name, failures) AS (
    SELECT 'job_sightings', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS('^(job_id|job_uid|job_title|employer_name)$')) FROM job_sightings
    ) ON *)
    UNION ALL SELECT 'dim_employer', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM dim_employer) ON *)
    UNION ALL SELECT 'dim_location', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM dim_location) ON *)
    UNION ALL SELECT 'dim_skills', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM dim_skills) ON *)
    UNION ALL SELECT 'skill_bridge', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM skill_bridge) ON *)
    UNION ALL SELECT 'snapshot_fact', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS('_sk$')) FROM snapshot_fact
    ) ON *)
    UNION ALL SELECT 'skill_lookup', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (match_type))) FROM skill_lookup
    ) ON *)
),
keys (check_name, key) AS (
    SELECT 'unique:dim_employer:employer_sk', list(employer_sk) FROM dim_employer
    UNION ALL SELECT 'unique:dim_employer:employer_name', list(employer_name) FROM dim_employer
    UNION ALL SELECT 'unique:dim_location:location_sk', list(location_sk) FROM dim_location
    UNION ALL SELECT 'unique:dim_skills:skill_sk', list(skill_sk) FROM dim_skills
    UNION ALL SELECT 'unique:dim_skills:skill_name', list(skill_name) FROM dim_skills
    UNION ALL SELECT 'unique:snapshot_fact:fct_job_postings_sk', list(fct_job_postings_sk) FROM snapshot_fact
    UNION ALL SELECT 'unique_combination:skill_bridge:job_posting_sk+skill_sk',
        list(json_array(job_posting_sk, skill_sk)::VARCHAR) FROM skill_bridge
    UNION ALL SELECT 'unique_combination:snapshot_fact:job_posting_sk+scraped_at',
        list(json_array(job_posting_sk, scraped_at)::VARCHAR) FROM snapshot_fact
    UNION ALL SELECT 'unique_combination:skill_lookup:skill_name+match_text',
        list(json_array(skill_name, match_text)::VARCHAR) FROM skill_lookup
),
repeats AS (
    SELECT check_name, value FROM (SELECT check_name, unnest(key) AS value FROM keys)
    GROUP BY ALL HAVING count(value) > 1
),
scores (check_name, failures) AS (
    SELECT concat_ws(':', 'not_null', table_name, column_name), failures FROM null_counts
    UNION ALL SELECT check_name, count(value) FROM keys LEFT JOIN repeats USING (check_name) GROUP BY ALL
    UNION ALL SELECT 'relationships:skill_bridge:skill_sk', count(skill_sk)
        FROM skill_bridge ANTI JOIN dim_skills USING (skill_sk)
    UNION ALL SELECT 'relationships:snapshot_fact:employer_sk', count(employer_sk)
        FROM snapshot_fact ANTI JOIN dim_employer USING (employer_sk)
    UNION ALL SELECT 'relationships:snapshot_fact:location_sk', count(location_sk)
        FROM snapshot_fact ANTI JOIN dim_location USING (location_sk)
    UNION ALL SELECT 'location_coverage', count(*) FROM check_location_coverage
    UNION ALL SELECT 'fact_row_count',
        (count(DISTINCT (job_posting_sk, scraped_at)) <> (SELECT count(*) FROM snapshot_fact))::BIGINT
        FROM posting_history
    UNION ALL SELECT 'uid_collisions', exceeds_limit::BIGINT FROM uid_collision_rate
)
SELECT *, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM scores
