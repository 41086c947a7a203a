SELECT
    request_id,
    lag(request_id) OVER (ORDER BY request_id) AS previous_request_id,
    request_id - previous_request_id - 1 AS missing_ids
FROM api_responses QUALIFY missing_ids <> 0
