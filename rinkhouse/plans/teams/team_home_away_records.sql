-- Each team's season record on each side.
WITH results AS (
    SELECT * FROM games
    WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_team_id <> away_team_id
), sides AS (
    SELECT game_id, season, game_date, 'home' AS side, home_team_id AS team_id, away_team_id AS opponent_id,
           home_score AS scored, away_score AS conceded
    FROM results
    UNION ALL
    SELECT game_id, season, game_date, 'away', away_team_id, home_team_id, away_score, home_score FROM results
), with_shots AS (
    SELECT *,
           (SELECT sum(shots) FROM team_game_stats AS f WHERE f.game_id = s.game_id AND f.team_id = s.team_id) AS own,
           (SELECT sum(shots) FROM team_game_stats AS f
            WHERE f.game_id = s.game_id AND f.team_id = s.opponent_id) AS other
    FROM sides AS s
    WHERE season IS NOT NULL
)
SELECT season, team_id, side, count(*) AS games_played,
       count(*) FILTER (scored > conceded) AS wins, count(*) FILTER (scored < conceded) AS losses,
       count(*) FILTER (scored = conceded) AS tied,
       sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
       sum(own) FILTER (other IS NOT NULL) / nullif(sum(own + other), 0) AS shot_share
FROM with_shots
GROUP BY season, team_id, side
