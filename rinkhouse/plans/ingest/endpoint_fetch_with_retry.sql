-- Each endpoint's first recorded response if it is usable, else its second.
WITH responses AS (
    SELECT DISTINCT *,
           coalesce(http_status NOT BETWEEN 400 AND 599, false) AS answered,
           coalesce(
               json_valid(body)
               AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'),
               false) AS valid
    FROM api_responses
), calls AS (
    SELECT *, answered AND valid AS ok, row_number() OVER (PARTITION BY endpoint ORDER BY request_id) AS attempts
    FROM responses
), needed AS (
    SELECT endpoint, IF(ok, 1, 2) AS attempts FROM calls WHERE calls.attempts = 1
)
SELECT endpoint, 'https://api.example.invalid/v1' || endpoint AS url, needed.attempts, http_status, body,
       coalesce(ok, false) AS ok
FROM needed LEFT JOIN calls USING (endpoint, attempts)
