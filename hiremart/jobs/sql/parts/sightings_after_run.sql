-- uses: raw_jobs = raw_after_run, stage_raw_jobs
SELECT * FROM stage_raw_jobs
