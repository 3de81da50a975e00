-- Each player's stretches of games for one team.
WITH played AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id, id) AS n,
           row_number() OVER (PARTITION BY player_id, team_id ORDER BY game_date, game_id, id) AS m
    FROM player_game_stats JOIN games USING (game_id)
    WHERE game_date IS NOT NULL AND player_id IS NOT NULL AND team_id IS NOT NULL
)
SELECT player_id, (row_number() OVER stints)::INT AS stint_no, team_id, lag(team_id) OVER stints AS previous_team_id,
       min(game_date) AS first_date, max(game_date) AS last_date, count(*) AS appearances,
       sum(coalesce(goals::BIGINT, 0) + coalesce(assists, 0))::BIGINT AS points
FROM played
GROUP BY player_id, team_id, n - m
WINDOW stints AS (PARTITION BY player_id ORDER BY min(n))
