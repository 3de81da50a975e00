-- Each endpoint's last run and last success.
WITH newest_first AS (
    SELECT *, count(*) FILTER (status = 'success') OVER (PARTITION BY endpoint ORDER BY run_id DESC) AS successes
    FROM ingestion_runs
)
SELECT endpoint, max(run_id) AS last_run_id, last(status ORDER BY run_id) AS last_status,
       last(error_message ORDER BY run_id) AS last_error,
       last(started_at ORDER BY run_id) FILTER (status = 'success') AS last_success_at,
       count(*) FILTER (successes = 0) AS runs_since_success
FROM newest_first
GROUP BY endpoint
