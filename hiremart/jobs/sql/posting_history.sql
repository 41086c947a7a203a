SELECT
    md5(coalesce(job_uid, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(employer_name, '_dbt_utils_surrogate_key_null_')) AS job_posting_sk,
    job_uid, job_id, employer_name, job_title, job_publisher, job_city, job_state, job_country, job_description,
    min_salary, max_salary, salary_range, salary_period, job_posted_at, employment_type, is_remote, job_apply_link,
    source_ingest_timestamp AS scraped_at, search_query AS search_term
FROM job_sightings
QUALIFY row_number() OVER (
    PARTITION BY job_uid, employer_name, source_ingest_timestamp
    ORDER BY job_publisher DESC NULLS FIRST, job_id, job_title, job_city, job_state, job_country, job_description,
        min_salary, max_salary, salary_range, salary_period, job_posted_at, employment_type, is_remote,
        job_apply_link, search_query
) = 1
