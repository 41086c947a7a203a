-- uses: posting_history
SELECT job_posting_sk, skill_name, count(DISTINCT lower(match_text)) AS phrases
FROM (SELECT DISTINCT job_posting_sk, lower(job_description) AS lowered FROM posting_history)
JOIN skill_lookup ON match_text <> '' AND CASE
    WHEN contains(lowered, lower(match_text))
        THEN regexp_matches(lowered, '(^|\W)' || regexp_escape(lower(match_text)) || '(\W|$)')
END
GROUP BY ALL
