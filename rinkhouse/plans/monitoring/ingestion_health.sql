-- Runs by status per day, source and endpoint.
SELECT started_at::DATE AS run_date, source, endpoint, count(*) AS runs,
       count(*) FILTER (status = 'success') AS succeeded,
       count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status = 'running') AS still_running,
       count(*) FILTER (status IS NULL OR status NOT IN ('success', 'failed', 'running')) AS other_status,
       coalesce(sum(records_fetched), 0)::BIGINT AS records,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) FILTER (finished_at >= started_at) AS mean_seconds
FROM ingestion_runs
GROUP BY run_date, source, endpoint
