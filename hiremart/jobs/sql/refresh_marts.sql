-- uses: refreshed_overview, snapshots_after_mark
SELECT fact.*, arrived.job_posting_sk IS NOT NULL AS is_new
FROM refreshed_overview AS fact LEFT JOIN snapshots_after_mark AS arrived
    ON fact.job_posting_sk = arrived.job_posting_sk AND fact.employer_sk = arrived.employer_sk
    AND fact.scraped_at IS NOT DISTINCT FROM arrived.scraped_at
