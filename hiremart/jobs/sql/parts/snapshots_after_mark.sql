-- uses: job_sightings = sightings_after_mark, snapshot_fact
SELECT DISTINCT job_posting_sk, scraped_at, employer_sk FROM snapshot_fact
