-- uses: job_sightings = stage_raw_jobs, labelled_history
SELECT * FROM labelled_history
