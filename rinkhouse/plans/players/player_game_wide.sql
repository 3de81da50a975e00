-- Every player fact with its game, player, team and opponent.
WITH sided AS (
    SELECT f.*, season, game_date, status AS game_status, full_name, position, teams.name AS team_name,
           CASE WHEN f.team_id = home_team_id THEN true WHEN f.team_id = away_team_id THEN false END AS is_home,
           CASE WHEN is_home THEN away_team_id WHEN NOT is_home THEN home_team_id END AS opponent_id
    FROM player_game_stats AS f
    LEFT JOIN games USING (game_id)
    LEFT JOIN teams USING (team_id)
    LEFT JOIN players USING (player_id)
)
SELECT sided.*, name AS opponent_name FROM sided LEFT JOIN teams ON teams.team_id = opponent_id
