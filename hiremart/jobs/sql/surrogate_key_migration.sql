SELECT
    job_uid,
    employer_name,
    md5(coalesce(job_uid, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(employer_name, '_dbt_utils_surrogate_key_null_')) AS job_posting_sk,
    md5(concat(job_uid, '-', employer_name)) AS legacy_sk,
    count(*) OVER (PARTITION BY job_posting_sk) AS pairs_per_key,
    count(*) OVER (PARTITION BY legacy_sk) AS pairs_per_legacy_key
FROM (SELECT DISTINCT job_uid, employer_name FROM job_sightings)
