-- uses: posting_tags
SELECT DISTINCT job_posting_sk, md5(coalesce(skill_name, '_dbt_utils_surrogate_key_null_')) AS skill_sk
FROM posting_tags
