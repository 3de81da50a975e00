-- The change between each team's consecutive snapshot dates.
WITH days AS (
    SELECT *, wins::BIGINT + losses + ot_losses AS games FROM standings_snapshot
    WHERE season IS NOT NULL AND team_id IS NOT NULL AND snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season, team_id, snapshot_date ORDER BY id DESC) = 1
), changes AS (
    SELECT season, team_id, snapshot_date, points,
           (snapshot_date - lag(snapshot_date) OVER timeline)::INT AS days_since,
           points::BIGINT - lag(points) OVER timeline AS points_change,
           games - lag(games) OVER timeline AS games_change
    FROM days
    WINDOW timeline AS (PARTITION BY season, team_id ORDER BY snapshot_date)
)
SELECT *, coalesce(points_change < 0 OR games_change < 0, false) AS went_backwards FROM changes
