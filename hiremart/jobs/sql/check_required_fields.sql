SELECT file_name, job_id, job_uid, job_title, employer_name, concat_ws(',',
    CASE WHEN job_id IS NULL THEN 'job_id' END, CASE WHEN job_uid IS NULL THEN 'job_uid' END,
    CASE WHEN job_title IS NULL THEN 'job_title' END, CASE WHEN employer_name IS NULL THEN 'employer_name' END
) AS null_columns
FROM job_sightings WHERE null_columns <> ''
