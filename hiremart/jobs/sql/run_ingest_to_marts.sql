-- uses: job_sightings = sightings_after_run, snapshot_fact, skill_bridge
SELECT
    job_posting_sk, count(*) AS snapshots, first_seen_date, last_seen_date,
    (SELECT count(*) FROM skill_bridge WHERE skill_bridge.job_posting_sk = snapshot_fact.job_posting_sk) AS skills
FROM snapshot_fact GROUP BY job_posting_sk, first_seen_date, last_seen_date
