-- uses: restated_history
SELECT
    job_posting_sk, job_uid, employer_name, scraped_at, job_id, job_title, job_publisher, min_salary, max_salary,
    salary_range, is_remote, last_batch_no
FROM restated_history
