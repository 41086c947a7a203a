-- uses: posting_history
WITH staged AS (SELECT employer_name, count(*) AS num_rows FROM job_sightings GROUP BY ALL),
history AS (SELECT employer_name, count(*) AS num_rows FROM posting_history GROUP BY ALL)
SELECT 'staged' AS side, * FROM (FROM staged EXCEPT FROM history)
UNION ALL
SELECT 'history', * FROM (FROM history EXCEPT FROM staged)
