-- Every path of the documents with every JSON type found there.
WITH RECURSIVE documents AS (
    SELECT *,
           regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]') AS lax,
           CASE WHEN json_valid(payload) AND NOT lax THEN payload END AS document
    FROM raw_api_payloads
), nodes AS (
    SELECT id, fetched_at, '$' AS json_path, document::JSON AS value FROM documents WHERE document IS NOT NULL
    UNION ALL
    SELECT id, fetched_at, json_path || coalesce('.' || unnest(json_keys(value)), '[]'),
           unnest(list_concat(json_extract(value, '$.*'), json_extract(value, '$[*]')))
    FROM nodes
    WHERE json_type(value) IN ('OBJECT', 'ARRAY')
)
SELECT json_path,
       CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(json_type(value)), 'null') END AS json_type,
       count(*) AS occurrences, count(DISTINCT id) AS documents,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM nodes
GROUP BY 1, 2
