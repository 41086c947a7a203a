WITH marked AS (
    SELECT
        file_name, source_ingest_timestamp AS scraped_at, load_timestamp::DATE AS load_date,
        max(scraped_at) OVER (ORDER BY load_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mark
    FROM job_sightings
),
judged AS (
    SELECT *,
        mark IS NOT NULL AND (scraped_at > mark) IS NOT TRUE AS skipped,
        mark IS NOT NULL AND (scraped_at > mark - INTERVAL 72 HOUR) IS NOT TRUE AS still_skipped
    FROM marked
)
SELECT
    load_date, mark, count(*) AS loaded_rows,
    count(*) FILTER (skipped) AS skipped_rows,
    count(DISTINCT file_name) FILTER (skipped) AS skipped_files,
    count(*) FILTER (still_skipped) AS skipped_with_lookback
FROM judged GROUP BY ALL
