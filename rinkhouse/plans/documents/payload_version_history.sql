-- Each endpoint's stretches of identical documents.
WITH compared AS (
    SELECT *, payload IS DISTINCT FROM lag(payload) OVER (PARTITION BY endpoint ORDER BY id) AS changed
    FROM raw_api_payloads
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY endpoint ORDER BY id) AS version_no FROM compared
)
SELECT endpoint, version_no, min(id) AS first_id, max(id) AS last_id, count(*) AS copies,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM numbered
GROUP BY endpoint, version_no
