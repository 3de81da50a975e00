-- Each day's figures after one undisturbed load.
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
)
SELECT requested_at::DATE AS batch_date, count(*) AS runs, count(records) AS succeeded,
       count(*) - count(records) AS failed, 0::BIGINT AS still_running, count(*) FILTER (stored) AS payloads,
       coalesce(sum(records), 0)::BIGINT AS records
FROM attempts
GROUP BY batch_date
