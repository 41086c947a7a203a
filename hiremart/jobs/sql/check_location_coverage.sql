-- uses: dim_location
SELECT * FROM (SELECT DISTINCT coalesce(COLUMNS('job_(city|state|country)'), 'UNKNOWN') FROM posting_history)
WHERE [upper(replace(label, 'ß', 'SS')) FOR label IN [job_city, job_state, job_country]]
    NOT IN (SELECT [job_city, job_state, job_country] FROM dim_location)
