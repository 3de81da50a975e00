-- Where the ledger and the raw store don't match.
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
)
SELECT 'unfinished_run' AS finding, run_id, NULL::BIGINT AS payload_id FROM ingestion_runs WHERE finished_at IS NULL
UNION ALL
SELECT 'success_without_payload', run_id, NULL FROM ingestion_runs ANTI JOIN raw_api_payloads USING (run_id)
WHERE status = 'success'
UNION ALL
SELECT 'several_payloads', run_id, NULL FROM ingestion_runs JOIN raw_api_payloads USING (run_id)
GROUP BY run_id HAVING count(*) > 1
UNION ALL
SELECT 'payload_without_run', run_id, id FROM raw_api_payloads ANTI JOIN ingestion_runs USING (run_id)
UNION ALL
SELECT 'count_mismatch', run_id, id FROM counted JOIN ingestion_runs USING (run_id)
WHERE status = 'success' AND NOT coalesce(records = records_fetched, false)
