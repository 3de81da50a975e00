-- Each game's furthest and then newest valid entry in the schedule documents.
WITH documents AS (
    SELECT *,
           regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]') AS lax,
           CASE WHEN json_valid(payload) AND NOT lax THEN payload END AS document
    FROM raw_api_payloads
), arrays AS (
    SELECT id, fetched_at, json_extract(document, '$.games[*]') AS elements FROM documents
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
        FROM (SELECT *, unnest(['game_id', 'season', 'home.team_id', 'home.score',
                                'away.team_id', 'away.score']) AS name
              FROM entries)
    )
), typed AS (
    SELECT payload_id, entry_no,
           max(number) FILTER (name = 'game_id') AS game_id,
           (max(number) FILTER (name = 'season'))::INT AS season,
           max(number) FILTER (name = 'home.team_id') AS home_team_id,
           max(number) FILTER (name = 'away.team_id') AS away_team_id,
           (max(number) FILTER (name = 'home.score'))::INT AS home_score,
           (max(number) FILTER (name = 'away.score'))::INT AS away_score
    FROM integers
    GROUP BY payload_id, entry_no
    HAVING NOT bool_or(unfit)
), texts AS (
    SELECT *, entry ->> 'game_date' AS day, entry ->> 'status' AS status, entry ->> 'venue' AS venue
    FROM typed JOIN entries USING (payload_id, entry_no)
)
SELECT game_id, season, try_cast(day AS DATE) AS game_date, home_team_id, away_team_id, home_score, away_score,
       status, venue, payload_id
FROM texts
WHERE game_id IS NOT NULL
  AND (day IS NULL OR regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_cast(day AS DATE)) >= 1)
  AND coalesce(json_type(entry, '$.status'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(entry, '$.venue'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(entry, '$.home'), 'NULL') IN ('OBJECT', 'NULL')
  AND coalesce(json_type(entry, '$.away'), 'NULL') IN ('OBJECT', 'NULL')
  AND (home_team_id IS NULL OR home_team_id IN (SELECT team_id FROM teams))
  AND (away_team_id IS NULL OR away_team_id IN (SELECT team_id FROM teams))
QUALIFY row_number() OVER (
    PARTITION BY game_id
    ORDER BY CASE status WHEN 'final' THEN 3 WHEN 'live' THEN 2 WHEN 'scheduled' THEN 1 ELSE 0 END DESC,
             payload_id DESC, entry_no DESC) = 1
