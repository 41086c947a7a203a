-- uses: labelled_history, posting_skills
WITH totals AS (
    SELECT employer, count(DISTINCT job_posting_sk) AS employer_postings FROM labelled_history GROUP BY ALL
),
counts AS (
    SELECT employer, skill_name, count(DISTINCT job_posting_sk) AS skill_postings
    FROM labelled_history JOIN posting_skills USING (job_posting_sk) GROUP BY ALL
)
SELECT
    employer AS employer_name,
    row_number() OVER (PARTITION BY employer ORDER BY skill_postings DESC, skill_name)::INT AS "position",
    skill_name, skill_postings, employer_postings
FROM counts JOIN totals USING (employer)
QUALIFY "position" <= 5
