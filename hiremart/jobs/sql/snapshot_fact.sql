-- uses: labelled_history, dim_employer, dim_location
SELECT
    md5(job_posting_sk || '-' || coalesce(epoch_us(scraped_at)::VARCHAR, '_dbt_utils_surrogate_key_null_'))
        AS fct_job_postings_sk,
    job_posting_sk, scraped_at, employer_sk, location_sk, job_title, employment_type, is_remote AS remote_flag,
    min_salary, max_salary, salary_range, salary_period, job_posted_at, job_apply_link, job_publisher,
    min(scrape_date) OVER posting AS first_seen_date,
    max(scrape_date) OVER posting AS last_seen_date,
    coalesce(scraped_at = max(scraped_at) OVER posting, false) AS is_active
FROM labelled_history
JOIN dim_employer ON dim_employer.employer_name = employer
JOIN dim_location AS place ON (place.job_city, place.job_state, place.job_country) = (city, state, country)
WINDOW posting AS (PARTITION BY job_posting_sk)
