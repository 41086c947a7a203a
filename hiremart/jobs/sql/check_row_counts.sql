-- uses: posting_history
SELECT 'equal_rowcount' AS check_name, group_value, count_a, count_b, abs(count_a - count_b) AS failures
FROM (SELECT search_term AS group_value, count(*) AS count_a FROM posting_history GROUP BY ALL)
JOIN (SELECT search_query AS group_value, count(*) AS count_b FROM job_sightings GROUP BY ALL) USING (group_value)
WHERE count_a <> count_b
UNION ALL
SELECT 'fewer_rows_than', group_value, count_a, count_b, greatest(count_a - count_b, 1)
FROM (SELECT file_name AS group_value, count(*) AS count_a FROM restated_sightings GROUP BY ALL)
JOIN (SELECT file_name AS group_value, count(*) AS count_b FROM job_sightings GROUP BY ALL) USING (group_value)
WHERE count_a >= count_b
