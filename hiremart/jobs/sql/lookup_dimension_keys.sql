-- uses: dim_employer, dim_location, raw_history
SELECT
    job_uid, raw_history.employer_name, scraped_at,
    coalesce(employer_sk, md5('UNKNOWN')) AS employer_sk,
    dim_employer.employer_sk IS NOT NULL AS employer_found,
    coalesce(location_sk, md5('UNKNOWN-UNKNOWN-UNKNOWN')) AS location_sk,
    place.location_sk IS NOT NULL AS location_found
FROM raw_history
LEFT JOIN dim_employer ON dim_employer.employer_name = employer
LEFT JOIN dim_location AS place ON (place.job_city, place.job_state, place.job_country) = (city, state, country)
