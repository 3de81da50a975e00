-- The ledger with its running runs closed.
WITH documents AS (
    SELECT *,
           regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]') AS lax,
           CASE WHEN json_valid(payload) AND NOT lax THEN payload END AS document
    FROM raw_api_payloads
), members AS (
    SELECT *,
           list_reverse(json_extract(document, '$.*'))[
               list_position(list_reverse(json_keys(document)), 'standings')] AS member
    FROM documents
), counted AS (
    SELECT *,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN NULL
                WHEN NOT list_contains(json_keys(document), 'standings') THEN 0
                WHEN json_type(member) = 'ARRAY' THEN json_array_length(member)
                WHEN json_type(member) = 'OBJECT' THEN len(list_distinct(json_keys(member)))
                WHEN json_type(member) = 'VARCHAR' THEN length(member ->> '$')
           END::INT AS records
    FROM members
), last_documents AS (
    SELECT run_id, id, records FROM counted QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY id DESC) = 1
)
SELECT * FROM ingestion_runs WHERE status IS DISTINCT FROM 'running'
UNION ALL
SELECT run_id, dag_id, source, endpoint, started_at, TIMESTAMP '2025-03-16',
       IF(records IS NULL, 'failed', 'success'), coalesce(records, records_fetched),
       CASE WHEN id IS NULL THEN 'no_payload' WHEN records IS NULL THEN 'uncountable' ELSE error_message END
FROM ingestion_runs LEFT JOIN last_documents USING (run_id)
WHERE status = 'running'
