-- uses: posting_spans
WITH calendar AS (
    SELECT unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY))::DATE AS date_day FROM posting_spans
)
SELECT
    date_day,
    count(job_posting_sk) AS open_postings,
    count(*) FILTER (first_day = date_day) AS new_postings,
    count(*) FILTER (last_day = date_day) AS last_seen_postings
FROM calendar LEFT JOIN posting_spans ON date_day BETWEEN first_day AND last_day
GROUP BY ALL
