-- uses: posting_spans
WITH spans AS (SELECT last_day - first_day + 1 AS span FROM posting_spans)
SELECT
    generated_number,
    count(*) FILTER (span = generated_number) AS ended,
    count(*) AS reached,
    count(*) / (SELECT count(*) FROM spans) AS reached_share
FROM (SELECT span, unnest(generate_series(1, span)) AS generated_number FROM spans)
GROUP BY generated_number
