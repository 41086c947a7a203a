-- uses: stage_raw_jobs
WITH mark AS (SELECT max(source_ingest_timestamp) FROM job_sightings)
SELECT * FROM stage_raw_jobs WHERE (FROM mark) IS NULL OR source_ingest_timestamp > (FROM mark)
