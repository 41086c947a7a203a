SELECT *, count(*) AS n_records FROM (
    SELECT 'salary_period' AS column_name, salary_period AS value, 'accepted' AS rule
    FROM job_sightings WHERE salary_period NOT IN ('YEAR', 'MONTH', 'WEEK', 'HOUR')
    UNION ALL SELECT 'employment_type', employment_type, 'accepted'
    FROM job_sightings WHERE employment_type NOT IN ('Full-time', 'Part-time', 'Contractor', 'Internship')
    UNION ALL SELECT 'employer_name', employer_name, 'banned'
    FROM job_sightings WHERE employer_name IN ('Unknown', 'Confidential')
    UNION ALL SELECT 'job_city', job_city, 'banned'
    FROM job_sightings WHERE job_city IN ('Unknown', 'Anywhere')
)
GROUP BY ALL
