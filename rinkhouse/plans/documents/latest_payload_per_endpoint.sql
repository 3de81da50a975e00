-- Each endpoint's document stored last, with its run.
SELECT p.endpoint, id, run_id, fetched_at, payload, status AS run_status, records_fetched
FROM raw_api_payloads AS p LEFT JOIN ingestion_runs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY p.endpoint ORDER BY id DESC) = 1
