-- uses: posting_history
WITH rounded AS (
    SELECT * REPLACE (min_salary::DECIMAL(38, 0) AS min_salary, max_salary::DECIMAL(38, 0) AS max_salary)
    FROM restated_sightings
),
batches AS (
    SELECT
        * EXCLUDE (file_name, load_timestamp)
            RENAME (source_ingest_timestamp AS scraped_at, search_query AS search_term, batch_no AS last_batch_no),
        md5(coalesce(job_uid, '_dbt_utils_surrogate_key_null_') || '-'
            || coalesce(employer_name, '_dbt_utils_surrogate_key_null_')) AS job_posting_sk
    FROM rounded
    QUALIFY row_number() OVER (
        PARTITION BY batch_no, job_uid, employer_name, source_ingest_timestamp
        ORDER BY job_publisher DESC NULLS FIRST, job_id, job_title, job_city, job_state, job_country, job_description,
            min_salary, max_salary, salary_period, job_posted_at, employment_type, is_remote, job_apply_link,
            search_query, job_latitude IS NULL, job_longitude IS NULL, job_benefits IS NULL
    ) = 1
)
SELECT * REPLACE (max(salary_range) OVER same_key AS salary_range)
FROM (FROM posting_history UNION ALL BY NAME FROM batches)
WINDOW same_key AS (PARTITION BY job_uid, employer_name, scraped_at)
QUALIFY last_batch_no IS NOT DISTINCT FROM max(last_batch_no) OVER same_key
