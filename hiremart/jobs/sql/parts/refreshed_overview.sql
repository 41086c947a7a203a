-- uses: job_sightings = refreshed_sightings, fact_overview
SELECT * FROM fact_overview
