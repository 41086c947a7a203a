-- uses: labelled_history
WITH postings AS (
    SELECT *, min(scraped_at) OVER (PARTITION BY job_posting_sk) AS first_seen_at FROM labelled_history
    QUALIFY row_number() OVER (PARTITION BY job_posting_sk ORDER BY scraped_at DESC, job_uid, employer_name) = 1
)
SELECT
    job_posting_sk, job_uid, employer_name, first_seen_at,
    first(job_posting_sk) OVER advert AS original_posting_sk,
    first(first_seen_at) OVER advert AS original_first_seen_at
FROM postings
WHERE job_uid IS NOT NULL AND first_seen_at IS NOT NULL
    AND employer NOT IN ('UNKNOWN', '') AND trim(job_description, ' ') <> ''
WINDOW advert AS (
    PARTITION BY employer, trim(upper(coalesce(job_title, 'UNKNOWN')), ' '), city, job_description
    ORDER BY first_seen_at, job_posting_sk
)
QUALIFY job_uid <> first(job_uid) OVER advert
