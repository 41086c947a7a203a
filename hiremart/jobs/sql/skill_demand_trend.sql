-- uses: posting_spans, posting_skills
WITH arrivals AS (SELECT job_posting_sk, date_trunc('month', first_day)::DATE AS month_start FROM posting_spans),
grid AS (
    SELECT unnest((SELECT list(DISTINCT skill_name) FROM dim_skills)) AS skill_name, *
    FROM (SELECT month_start, count(*) AS month_postings FROM arrivals GROUP BY ALL)
),
cells AS (
    SELECT
        skill_name, month_start, count(job_posting_sk) AS skill_postings, month_postings,
        (20000 * skill_postings + month_postings) // (2 * month_postings) AS hundredths
    FROM grid LEFT JOIN (FROM arrivals JOIN posting_skills USING (job_posting_sk)) USING (skill_name, month_start)
    GROUP BY skill_name, month_start, month_postings
)
SELECT
    this.* EXCLUDE (hundredths),
    this.hundredths / 100 AS skill_percentage,
    (this.hundredths - prior.hundredths) / 100 AS change_points
FROM cells AS this
LEFT JOIN cells AS prior
    ON prior.skill_name = this.skill_name AND prior.month_start = this.month_start - INTERVAL 1 MONTH
