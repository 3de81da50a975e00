-- The teams with the newest valid entry of each in place of the stored row.
WITH documents AS (
    SELECT *,
           regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]') AS lax,
           CASE WHEN json_valid(payload) AND NOT lax THEN payload END AS document
    FROM raw_api_payloads
), arrays AS (
    SELECT id, fetched_at, json_extract(document, '$.teams[*]') AS elements FROM documents
), entries AS (
    SELECT id AS payload_id, fetched_at, unnest(elements) AS entry, generate_subscripts(elements, 1) - 1 AS entry_no
    FROM arrays
), integers AS (
    SELECT *, coalesce(kind <> 'NULL' AND number IS NULL, false) AS unfit
    FROM (
        SELECT payload_id, entry_no, name, json_type(entry, '$.' || name) AS kind, entry ->> ('$.' || name) AS text,
               CASE WHEN NOT regexp_full_match(text, IF(kind = 'VARCHAR', '[0-9]+', '-?[0-9]+(\.0+)?')) THEN NULL
                    WHEN name LIKE '%id' THEN try_cast(text AS BIGINT)
                    ELSE try_cast(text AS INT) END AS number
        FROM (SELECT *, unnest(['team_id']) AS name
              FROM entries)
    )
), newest AS (
    SELECT number AS team_id, entry ->> 'name' AS name, entry ->> 'abbreviation' AS abbreviation,
           entry ->> 'city' AS city, entry ->> 'conference' AS conference, entry ->> 'division' AS division,
           IF(json_type(entry, '$.active') IS NULL, true, (entry ->> 'active') = 'true') AS active, payload_id
    FROM entries JOIN integers USING (payload_id, entry_no)
    WHERE number IS NOT NULL
      AND json_type(entry, '$.name') = 'VARCHAR'
      AND coalesce(json_type(entry, '$.active'), 'NULL') IN ('BOOLEAN', 'NULL')
      AND coalesce(json_type(entry, '$.abbreviation'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(entry, '$.city'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(entry, '$.conference'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(entry, '$.division'), 'NULL') IN ('VARCHAR', 'NULL')
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY payload_id DESC, entry_no DESC) = 1
)
SELECT * FROM newest
UNION ALL
SELECT *, NULL FROM teams WHERE team_id NOT IN (SELECT team_id FROM newest)
