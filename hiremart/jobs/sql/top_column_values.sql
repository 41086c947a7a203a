SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST)::INT AS "position",
    value,
    count(*) AS row_count
FROM (FROM job_sightings WHERE employment_type = 'Full-time')
UNPIVOT INCLUDE NULLS (value FOR column_name IN (employer_name, job_title, job_city, job_publisher))
GROUP BY column_name, value
QUALIFY "position" <= 25
