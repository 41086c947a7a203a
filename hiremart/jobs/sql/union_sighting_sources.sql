SELECT 'job_sightings' AS source_relation, * FROM job_sightings WHERE job_uid IS NOT NULL
UNION ALL BY NAME
SELECT 'restated_sightings' AS source_relation, * REPLACE (
    min_salary::DECIMAL(38, 0) AS min_salary, max_salary::DECIMAL(38, 0) AS max_salary, batch_no::VARCHAR AS batch_no
)
FROM restated_sightings WHERE job_uid IS NOT NULL
