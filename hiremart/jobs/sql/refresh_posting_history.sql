-- uses: posting_history, raw_history
WITH mark AS (SELECT max(scraped_at) FROM posting_history)
SELECT
    job_posting_sk, job_uid, employer_name, scraped_at, job_id, job_title, job_publisher, min_salary, max_salary,
    search_term, is_new
FROM (
    SELECT *, false AS is_new FROM posting_history
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM raw_history WHERE (FROM mark) IS NULL OR scraped_at > (FROM mark)
)
QUALIFY row_number() OVER (PARTITION BY job_uid, employer_name, scraped_at ORDER BY is_new DESC) = 1
