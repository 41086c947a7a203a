SELECT
    employer_name,
    count(*) FILTER (employment_type = 'Full-time') AS n_full_time,
    count(*) FILTER (employment_type = 'Part-time') AS n_part_time,
    count(*) FILTER (employment_type = 'Contractor') AS n_contractor,
    count(*) FILTER (employment_type = 'Internship') AS n_internship,
    count(*) FILTER (employment_type = 'Full-time and Part-time') AS n_full_time_and_part_time,
    count(DISTINCT job_uid) FILTER (employment_type ILIKE 'full%') AS jobs_like_full,
    max(max_salary) FILTER (employment_type = 'Contractor') AS max_salary_contractor
FROM job_sightings GROUP BY ALL
