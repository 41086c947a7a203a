WITH vetoes AS (
    SELECT skill_name, '(?s)' || exclusion_regex AS pattern FROM skill_exclusions
    WHERE trim(exclusion_regex, ' ') <> '' AND try(regexp_matches('', exclusion_regex)) IS NOT NULL
),
hits AS (
    SELECT DISTINCT job_description, skill_name, match_type
    FROM (SELECT DISTINCT job_description, lower(job_description) AS lowered FROM job_sightings)
    JOIN skill_lookup ON match_text <> '' AND CASE
        WHEN match_type = 'standard' AND contains(lowered, lower(match_text))
            THEN regexp_matches(lowered, '(^|\W)' || regexp_escape(lower(match_text)) || '(\W|$)')
        WHEN match_type = 'contextual' AND contains(job_description, match_text)
            THEN regexp_matches(job_description, '(^|\W)' || regexp_escape(match_text) || '(\W|$)')
    END
)
SELECT
    job_description, skill_name, match_type,
    coalesce(bool_or(regexp_full_match(job_description, pattern)), false) AS vetoed_whole,
    coalesce(bool_or(regexp_matches(job_description, pattern)), false) AS vetoed_anywhere
FROM hits LEFT JOIN vetoes USING (skill_name)
GROUP BY ALL
