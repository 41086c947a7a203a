-- uses: description_hits
SELECT
    skill_name,
    count(DISTINCT (job_uid, employer_name)) AS postings,
    min(source_ingest_timestamp) AS first_seen_at,
    max(source_ingest_timestamp) AS last_seen_at
FROM job_sightings JOIN description_hits USING (job_description)
WHERE NOT vetoed_whole AND trim(skill_name, ' ') <> '' GROUP BY ALL
