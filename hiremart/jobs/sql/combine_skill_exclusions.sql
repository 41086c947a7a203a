SELECT
    skill_name,
    string_agg(format('({})', exclusion_regex), '|' ORDER BY exclusion_regex) AS combined_exclusion_regex,
    count(*) AS patterns
FROM skill_exclusions WHERE trim(exclusion_regex, ' ') <> '' GROUP BY ALL
