WITH times AS (
    SELECT DISTINCT job_uid, employer_name, source_ingest_timestamp AS seen FROM job_sightings WHERE seen IS NOT NULL
),
gaps AS (
    SELECT *, seen > lag(seen) OVER (PARTITION BY job_uid, employer_name ORDER BY seen) + INTERVAL 336 HOUR AS after_gap
    FROM times
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY job_uid, employer_name ORDER BY seen) AS spell FROM gaps
)
SELECT
    job_uid, employer_name, min(seen) AS spell_start, max(seen) AS spell_end, count(*) AS scrapes,
    spell > 0 AS is_relisting
FROM numbered GROUP BY job_uid, employer_name, spell
