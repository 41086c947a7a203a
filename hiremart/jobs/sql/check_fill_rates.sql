WITH counts AS (
    SELECT
        job_publisher,
        date_trunc('month', timezone('UTC', source_ingest_timestamp))::DATE AS scrape_month,
        count(*) AS group_rows,
        count(COLUMNS(['min_salary', 'job_city', 'job_description']))
    FROM job_sightings GROUP BY job_publisher, scrape_month
),
bounds (column_name, low, high) AS (VALUES ('min_salary', 0.4, 0.9), ('job_city', 0.8, 1), ('job_description', 0.95, 1))
SELECT job_publisher, scrape_month, column_name, group_rows, filled / group_rows AS not_null_proportion
FROM (UNPIVOT counts ON min_salary, job_city, job_description INTO NAME column_name VALUE filled)
JOIN bounds USING (column_name)
WHERE filled NOT BETWEEN low * group_rows AND high * group_rows
