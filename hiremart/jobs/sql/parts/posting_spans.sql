-- uses: labelled_history
SELECT job_posting_sk, min(scrape_date) AS first_day, max(scrape_date) AS last_day
FROM labelled_history WHERE scraped_at IS NOT NULL GROUP BY ALL
