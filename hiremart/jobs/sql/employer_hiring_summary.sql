-- uses: snapshot_fact
SELECT
    employer_sk,
    employer_name,
    count(DISTINCT job_posting_sk) AS postings,
    count(DISTINCT job_posting_sk) FILTER (job_role <> 'Other') AS tracked_postings,
    count(DISTINCT job_posting_sk) FILTER (remote_flag) AS remote_postings,
    count(DISTINCT location_sk) AS locations,
    timezone('UTC', min(scraped_at))::DATE AS first_seen_date,
    timezone('UTC', max(scraped_at))::DATE AS last_seen_date
FROM dim_employer JOIN snapshot_fact USING (employer_sk) JOIN title_roles ON title IS NOT DISTINCT FROM job_title
GROUP BY employer_sk, employer_name
