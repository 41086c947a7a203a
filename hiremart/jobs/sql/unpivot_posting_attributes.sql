-- uses: posting_history
SELECT * FROM (
    SELECT job_uid, employer_name, scraped_at, COLUMNS(
        ['job_title', 'job_publisher', 'min_salary', 'max_salary', 'salary_period', 'employment_type', 'is_remote']
    )::VARCHAR
    FROM posting_history
)
UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (job_uid, employer_name, scraped_at))))
