-- uses: posting_history
SELECT
    search_term,
    count(DISTINCT scraped_at) AS scrapes,
    count(DISTINCT job_posting_sk) AS postings,
    count(DISTINCT job_posting_sk) FILTER (terms = 1) AS exclusive_postings,
    count(*) FILTER (place = 1) AS first_finds
FROM (
    SELECT *,
        count(DISTINCT search_term) OVER (PARTITION BY job_posting_sk) AS terms,
        row_number() OVER (PARTITION BY job_posting_sk ORDER BY scraped_at, search_term) AS place
    FROM posting_history WHERE search_term IS NOT NULL
)
GROUP BY ALL
