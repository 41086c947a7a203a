SELECT DISTINCT
    job_title AS title,
    CASE
        WHEN lower(job_title) LIKE '%analytics engineer%' THEN 'Analytics Engineer'
        WHEN regexp_matches(lower(job_title), 'data (& ai )?engineer') THEN 'Data Engineer'
        WHEN regexp_matches(lower(job_title), '(business intelligence|bi) engineer') THEN 'BI Engineer'
        ELSE 'Other'
    END AS job_role
FROM job_sightings
