-- uses: labelled_history
SELECT DISTINCT
    md5(concat_ws('-', city, state, country)) AS location_sk,
    city AS job_city, state AS job_state, country AS job_country
FROM labelled_history
