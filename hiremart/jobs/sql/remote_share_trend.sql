-- uses: labelled_history
WITH weeks AS (
    SELECT
        job_role,
        date_trunc('week', scrape_date)::DATE AS week_start,
        count(DISTINCT job_posting_sk) AS total_postings,
        count(DISTINCT job_posting_sk) FILTER (is_remote) AS remote_postings,
        (20000 * remote_postings + total_postings) // (2 * total_postings) AS hundredths
    FROM labelled_history WHERE job_role <> 'Other' AND scraped_at IS NOT NULL
    GROUP BY job_role, week_start
)
SELECT
    this.* EXCLUDE (hundredths),
    this.hundredths / 100 AS remote_percentage,
    (this.hundredths - prior.hundredths) / 100 AS change_points
FROM weeks AS this LEFT JOIN weeks AS prior ON prior.job_role = this.job_role AND prior.week_start = this.week_start - 7
