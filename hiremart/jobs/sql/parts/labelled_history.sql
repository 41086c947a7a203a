-- uses: posting_history, title_roles
SELECT
    posting_history.*,
    job_role,
    timezone('UTC', scraped_at)::DATE AS scrape_date,
    trim(upper(replace(coalesce(employer_name, 'UNKNOWN'), 'ß', 'SS')), ' ') AS employer,
    trim(upper(replace(coalesce(job_city, 'UNKNOWN'), 'ß', 'SS')), ' ') AS city,
    trim(upper(replace(coalesce(job_state, 'UNKNOWN'), 'ß', 'SS')), ' ') AS state,
    trim(upper(replace(coalesce(job_country, 'UNKNOWN'), 'ß', 'SS')), ' ') AS country
FROM posting_history JOIN title_roles ON title IS NOT DISTINCT FROM job_title
