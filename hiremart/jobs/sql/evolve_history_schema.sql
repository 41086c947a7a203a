-- uses: restated_history
WITH filled AS (SELECT count(COLUMNS(* EXCLUDE (last_batch_no))), count(*) AS total_rows FROM restated_history)
SELECT
    column_name,
    list_position([
        'job_posting_sk', 'job_uid', 'job_id', 'employer_name', 'job_title', 'job_publisher', 'job_city', 'job_state',
        'job_country', 'job_description', 'min_salary', 'max_salary', 'salary_range', 'salary_period', 'job_posted_at',
        'employment_type', 'is_remote', 'job_apply_link', 'scraped_at', 'search_term',
        'job_latitude', 'job_longitude', 'job_benefits'
    ], column_name) AS "position",
    CASE WHEN "position" > 20 THEN 'added' WHEN column_name = 'salary_range' THEN 'vanished' ELSE 'kept' END AS change,
    non_null_rows,
    total_rows
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE non_null_rows)
