-- uses: yearly_pay
SELECT job_role, greatest(0, least(21, floor((pay - 40000) / 10000) + 1))::INT AS bucket, count(*) AS postings
FROM yearly_pay GROUP BY ALL
