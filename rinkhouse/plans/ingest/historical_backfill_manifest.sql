-- The endpoints and days without a successful run.
WITH wanted AS (
    SELECT endpoint, unnest(generate_series(DATE '2024-01-01', DATE '2025-03-15', INTERVAL 1 DAY))::DATE AS fetch_date
    FROM (SELECT DISTINCT endpoint FROM ingestion_runs)
)
SELECT wanted.endpoint, fetch_date, count(run_id) AS earlier_attempts
FROM wanted LEFT JOIN ingestion_runs AS runs ON runs.endpoint = wanted.endpoint AND started_at::DATE = fetch_date
GROUP BY wanted.endpoint, fetch_date
HAVING count(*) FILTER (status = 'success') = 0
