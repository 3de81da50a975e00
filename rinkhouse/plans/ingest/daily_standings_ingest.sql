-- Each day's first usable standings response among its first two.
WITH responses AS (
    SELECT DISTINCT *,
           coalesce(http_status NOT BETWEEN 400 AND 599, false) AS answered,
           coalesce(
               json_valid(body)
               AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'),
               false) AS valid
    FROM api_responses
), documents AS (
    SELECT *, answered AND valid AS stored, CASE WHEN answered AND valid THEN body END AS document FROM responses
), members AS (
    SELECT *,
           list_reverse(json_extract(document, '$.*'))[
               list_position(list_reverse(json_keys(document)), 'standings')] AS member
    FROM documents
), attempts AS (
    SELECT *,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN NULL
                WHEN NOT list_contains(json_keys(document), 'standings') THEN 0
                WHEN json_type(member) = 'ARRAY' THEN json_array_length(member)
                WHEN json_type(member) = 'OBJECT' THEN len(list_distinct(json_keys(member)))
                WHEN json_type(member) = 'VARCHAR' THEN length(member ->> '$')
           END::INT AS records
    FROM members
), tried AS (
    SELECT *, requested_at::DATE AS run_date FROM attempts
    WHERE endpoint = '/standings/now' AND requested_at >= TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY requested_at, request_id) <= 2
), loaded AS (
    SELECT * FROM tried WHERE stored
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY requested_at, request_id) = 1
)
SELECT run_date, row_number() OVER (ORDER BY run_date) AS run_id, request_id, endpoint,
       IF(records IS NULL, 'running', 'success') AS status, coalesce(records, 0) AS records_fetched,
       1::BIGINT AS payloads
FROM loaded
