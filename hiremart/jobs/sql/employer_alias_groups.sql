-- uses: labelled_history
WITH RECURSIVE listings AS (
    SELECT DISTINCT job_uid, employer FROM labelled_history WHERE employer NOT IN ('UNKNOWN', '')
),
links (here, there) AS (SELECT DISTINCT a.employer, b.employer FROM listings AS a JOIN listings AS b USING (job_uid)),
reached (employer_name, here) AS (
    SELECT employer, employer FROM listings
    UNION
    SELECT employer_name, there FROM reached JOIN links USING (here)
)
SELECT employer_name, min(here) AS group_name, count(*) AS group_size FROM reached GROUP BY ALL
