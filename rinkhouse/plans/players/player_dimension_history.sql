-- Each player's versions of team and position.
WITH moments AS (
    SELECT * FROM player_updates WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, updated_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM moments
    WINDOW timeline AS (PARTITION BY player_id ORDER BY updated_at)
    QUALIFY row_number() OVER timeline = 1
         OR team_id IS DISTINCT FROM lag(team_id) OVER timeline
         OR position IS DISTINCT FROM lag(position) OVER timeline
)
SELECT player_id, (row_number() OVER timeline)::INT AS version_no, team_id, position,
       updated_at AS valid_from, lead(updated_at) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY player_id ORDER BY updated_at)
