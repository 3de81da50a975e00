-- Each endpoint's newest due request.
SELECT endpoint, request_id, requested_at, count(*) OVER (PARTITION BY endpoint) - 1 AS skipped
FROM (SELECT DISTINCT * FROM api_responses)
WHERE requested_at >= TIMESTAMP '2024-01-01' AND requested_at < TIMESTAMP '2025-03-15'
QUALIFY row_number() OVER (PARTITION BY endpoint ORDER BY requested_at DESC, request_id DESC) = 1
