-- uses: snapshot_fact, skill_bridge
SELECT
    job_posting_sk, scraped_at, employer_sk, location_sk, job_publisher, first_seen_date, last_seen_date, is_active,
    employer_name, job_city, coalesce(skills, 0) AS skills
FROM snapshot_fact
JOIN (SELECT employer_sk, min(employer_name) AS employer_name FROM dim_employer GROUP BY ALL) USING (employer_sk)
JOIN (SELECT location_sk, min(job_city) AS job_city FROM dim_location GROUP BY ALL) USING (location_sk)
LEFT JOIN (SELECT job_posting_sk, count(*) AS skills FROM skill_bridge GROUP BY ALL) USING (job_posting_sk)
