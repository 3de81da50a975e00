-- Each gap in the ledger, with the first usable one of that day's first two responses.
WITH gaps AS (
    SELECT endpoint, unnest(generate_series(DATE '2024-01-01', DATE '2025-03-15', INTERVAL 1 DAY))::DATE AS fetch_date
    FROM (SELECT DISTINCT endpoint FROM ingestion_runs)
    EXCEPT
    SELECT endpoint, started_at::DATE FROM ingestion_runs WHERE status = 'success'
), calls AS (
    SELECT *, requested_at::DATE AS fetch_date,
           row_number() OVER (PARTITION BY endpoint, requested_at::DATE ORDER BY requested_at, request_id) AS attempt,
           CASE WHEN http_status NOT BETWEEN 400 AND 599 AND json_valid(body)
                 AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
                THEN body END AS document
    FROM (SELECT DISTINCT * FROM api_responses)
), passing AS (
    SELECT *,
           list_reverse(json_extract(document, '$.*'))[
               list_position(list_reverse(json_keys(document)), 'standings')] AS member
    FROM calls
    WHERE attempt <= 2 AND document IS NOT NULL
    QUALIFY attempt = min(attempt) OVER (PARTITION BY endpoint, fetch_date)
), counted AS (
    SELECT *,
           CASE WHEN json_type(document) <> 'OBJECT' THEN NULL
                WHEN NOT list_contains(json_keys(document), 'standings') THEN 0
                WHEN json_type(member) = 'ARRAY' THEN json_array_length(member)
                WHEN json_type(member) = 'OBJECT' THEN len(list_distinct(json_keys(member)))
                WHEN json_type(member) = 'VARCHAR' THEN length(member ->> '$')
           END::INT AS records
    FROM passing
)
SELECT endpoint, fetch_date, coalesce(attempt, 2)::INT AS attempts, request_id,
       CASE WHEN request_id IS NULL THEN 'unavailable' WHEN records IS NULL THEN 'uncountable' ELSE 'filled' END
           AS outcome,
       coalesce(records, 0) AS records_fetched, records IS NULL AS still_missing
FROM gaps LEFT JOIN counted USING (endpoint, fetch_date)
