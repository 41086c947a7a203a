SELECT file_name, job_id, column_name, value <> '' AS needs_trim
FROM (
    UNPIVOT job_sightings ON job_title, employer_name, job_description, job_city, job_apply_link
    INTO NAME column_name VALUE value
)
WHERE trim(value, ' ') = ''
