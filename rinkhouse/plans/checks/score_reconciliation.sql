-- The sides of final games whose three goal counts don't agree.
WITH sides AS (
    SELECT game_id, 'home' AS side, home_team_id AS team_id, home_score AS score FROM games WHERE status = 'final'
    UNION ALL
    SELECT game_id, 'away', away_team_id, away_score FROM games WHERE status = 'final'
), counted AS (
    SELECT *,
           (SELECT sum(goals)::BIGINT FROM team_game_stats AS f
            WHERE f.game_id = s.game_id AND f.team_id = s.team_id) AS team_goals,
           (SELECT sum(goals)::BIGINT FROM player_game_stats AS f
            WHERE f.game_id = s.game_id AND f.team_id = s.team_id) AS player_goals
    FROM sides AS s
)
SELECT * FROM counted WHERE NOT coalesce(score = team_goals AND score = player_goals, false)
