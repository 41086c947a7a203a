WITH lines AS (
    SELECT file_name, regexp_extract_all(content, '(?:"[^"]*"|[^\r\n])+') AS records
    FROM rule_files WHERE file_name IN ('skill_lookup.csv', 'skill_exclusions.csv')
),
records AS (
    SELECT file_name, list_transform(
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
    ) AS cells
    FROM (SELECT file_name, unnest(records[2:]) AS record FROM lines)
)
SELECT file_name, cells[1] AS skill_category, cells[2] AS skill_name, cells[3] AS match_text, cells[4] AS match_type
FROM records WHERE file_name = 'skill_lookup.csv' AND len(cells) = 4
UNION ALL BY NAME
SELECT file_name, cells[1] AS skill_name, cells[2] AS exclusion_regex
FROM records WHERE file_name = 'skill_exclusions.csv' AND len(cells) = 2
