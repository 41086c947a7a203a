SELECT 'all' AS check_name, job_uid, file_name, batch_no
FROM restated_sightings ANTI JOIN job_sightings USING (job_uid)
WHERE job_uid IS NOT NULL
UNION ALL
SELECT 'salaried', job_uid, file_name, batch_no
FROM restated_sightings ANTI JOIN (FROM job_sightings WHERE min_salary IS NOT NULL) USING (job_uid)
WHERE job_uid IS NOT NULL AND min_salary IS NOT NULL
