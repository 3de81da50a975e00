-- Every standings entry with its outcome.
WITH documents AS (
    SELECT *,
           regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]') AS lax,
           CASE WHEN json_valid(payload) AND NOT lax THEN payload END AS document
    FROM raw_api_payloads
), arrays AS (
    SELECT id, fetched_at, json_extract(document, '$.standings[*]') AS elements FROM documents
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
        FROM (SELECT *, unnest(['team_id', 'season', 'wins', 'losses', 'ot_losses', 'points']) AS name
              FROM entries)
    )
), typed AS (
    SELECT payload_id, entry_no, bool_or(unfit) AS unfit,
           (max(number) FILTER (name = 'season'))::INT AS season,
           max(number) FILTER (name = 'team_id') AS team_id,
           (max(IF(kind IS NULL, 0, number)) FILTER (name = 'wins'))::INT AS wins,
           (max(IF(kind IS NULL, 0, number)) FILTER (name = 'losses'))::INT AS losses,
           (max(IF(kind IS NULL, 0, number)) FILTER (name = 'ot_losses'))::INT AS ot_losses,
           (max(IF(kind IS NULL, 0, number)) FILTER (name = 'points'))::INT AS points
    FROM integers JOIN entries USING (payload_id, entry_no)
    WHERE json_type(entry) = 'OBJECT'
    GROUP BY payload_id, entry_no
), judged AS (
    SELECT *,
           CASE WHEN unfit IS NULL THEN 'not_object'
                WHEN unfit THEN 'bad_type'
                WHEN NOT (team_id IS NULL OR team_id IN (SELECT team_id FROM teams)) THEN 'unknown_team'
                ELSE 'loaded' END AS outcome
    FROM entries LEFT JOIN typed USING (payload_id, entry_no)
)
SELECT payload_id, entry_no::INT AS entry_no,
       IF(outcome = 'loaded', row_number() OVER (PARTITION BY outcome ORDER BY payload_id, entry_no), NULL)
           + (SELECT coalesce(max(id), 0) FROM standings_snapshot) AS id,
       season, team_id, coalesce(fetched_at::DATE, DATE '2025-03-16') AS snapshot_date,
       wins, losses, ot_losses, points, outcome
FROM judged
