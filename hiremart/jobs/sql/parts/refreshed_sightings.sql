-- uses: sightings_after_mark
SELECT * FROM sightings_after_mark
UNION ALL BY NAME
SELECT held.* FROM job_sightings AS held ANTI JOIN sightings_after_mark AS arrived
    ON held.job_uid IS NOT DISTINCT FROM arrived.job_uid
    AND held.employer_name IS NOT DISTINCT FROM arrived.employer_name
    AND held.source_ingest_timestamp IS NOT DISTINCT FROM arrived.source_ingest_timestamp
