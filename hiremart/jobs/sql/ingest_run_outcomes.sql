-- uses: response_documents
SELECT
    run_id,
    count(*) AS requests,
    count(*) FILTER (attempt > 1) AS retries,
    count(DISTINCT search_query) AS searches,
    count(DISTINCT search_query) FILTER (is_usable) AS answered,
    answered = searches AS succeeded,
    min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at
FROM api_responses LEFT JOIN (SELECT request_id, is_usable FROM response_documents) USING (request_id)
GROUP BY run_id
