-- uses: posting_history
WITH marked AS (
    SELECT *, (job_title, min_salary, max_salary, is_remote) AS state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY job_uid, employer_name ORDER BY scraped_at) AS changed
    FROM posting_history WHERE scraped_at IS NOT NULL
),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY job_uid, employer_name ORDER BY scraped_at)::INT AS version
    FROM marked
)
SELECT
    job_uid, employer_name, version, job_title, min_salary, max_salary, is_remote,
    min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER (PARTITION BY job_uid, employer_name ORDER BY version) AS valid_to,
    count(*) AS scrapes
FROM numbered GROUP BY job_uid, employer_name, version, job_title, min_salary, max_salary, is_remote
