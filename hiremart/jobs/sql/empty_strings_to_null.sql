SELECT * REPLACE (
    nullif(file_name, '') AS file_name,
    nullif(search_query, '') AS search_query,
    nullif(job_id, '') AS job_id,
    nullif(job_uid, '') AS job_uid,
    nullif(job_title, '') AS job_title,
    nullif(job_publisher, '') AS job_publisher,
    nullif(employer_name, '') AS employer_name,
    nullif(job_description, '') AS job_description,
    nullif(job_city, '') AS job_city,
    nullif(job_state, '') AS job_state,
    nullif(job_country, '') AS job_country,
    nullif(salary_range, '') AS salary_range,
    nullif(salary_period, '') AS salary_period,
    nullif(employment_type, '') AS employment_type,
    nullif(job_apply_link, '') AS job_apply_link
)
FROM job_sightings
