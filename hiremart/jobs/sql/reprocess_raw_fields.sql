-- uses: converted_jobs
WITH extended AS (
    SELECT
        *,
        [
            CASE WHEN json_type(number) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(try_cast(number AS DOUBLE))
                THEN try_cast(number AS DOUBLE) END
            FOR number IN json_extract(job, ['$.job_latitude', '$.job_longitude'])
        ] AS place,
        CASE WHEN json_type(job, '$.job_work_mode') = 'VARCHAR' THEN job ->> 'job_work_mode' END AS job_work_mode,
        CASE WHEN json_type(job, '$.job_benefits') = 'ARRAY'
            AND list_has_all(['VARCHAR'], json_type(job, '$.job_benefits[*]'))
            THEN job ->> '$.job_benefits[*]' END AS job_benefits
    FROM converted_jobs
)
SELECT
    md5(coalesce(job_uid, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(employer_name, '_dbt_utils_surrogate_key_null_')) AS job_posting_sk,
    job_uid, employer_name, source_ingest_timestamp AS scraped_at, job_id, job_publisher,
    place[1] AS job_latitude, place[2] AS job_longitude, job_work_mode, job_benefits
FROM extended
QUALIFY row_number() OVER (
    PARTITION BY job_uid, employer_name, source_ingest_timestamp
    ORDER BY job_publisher DESC NULLS FIRST, job_id, job_title, job_city, job_state, job_country, job_description,
        min_salary, max_salary, salary_range, salary_period, job_posted_at, employment_type, is_remote,
        job_apply_link, search_query, place[1], place[2], job_work_mode, job_benefits
) = 1
