-- Each endpoint's stretches of two or more failed calls.
WITH calls AS (
    SELECT DISTINCT *, coalesce(http_status BETWEEN 400 AND 599, true) AS failed FROM api_responses
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY requested_at, request_id) AS n,
           row_number() OVER (PARTITION BY endpoint, failed ORDER BY requested_at, request_id) AS m
    FROM calls
), episodes AS (
    SELECT endpoint, arg_min(request_id, n) AS first_request_id, min(requested_at) AS started_at,
           max(requested_at) AS last_failed_at, count(*) AS failures, max(n) + 1 AS next_n
    FROM numbered WHERE failed
    GROUP BY endpoint, n - m
    HAVING count(*) >= 2
)
SELECT e.endpoint, first_request_id, started_at, last_failed_at, failures, requested_at AS recovered_at
FROM episodes AS e LEFT JOIN numbered ON numbered.endpoint = e.endpoint AND n = next_n
