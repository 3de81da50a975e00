-- The win shares of each team, its opponents and theirs.
WITH results AS (
    SELECT * FROM games
    WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_team_id <> away_team_id
), sides AS (
    SELECT game_id, season, game_date, 'home' AS side, home_team_id AS team_id, away_team_id AS opponent_id,
           home_score AS scored, away_score AS conceded
    FROM results
    UNION ALL
    SELECT game_id, season, game_date, 'away', away_team_id, home_team_id, away_score, home_score FROM results
), played AS (
    SELECT *, CASE WHEN scored > conceded THEN 1 WHEN scored = conceded THEN 0.5 ELSE 0 END::DOUBLE AS outcome
    FROM sides WHERE season IS NOT NULL
), met AS (
    SELECT *,
           (SELECT avg(outcome) FROM played AS o
            WHERE o.season = p.season AND o.team_id = p.opponent_id AND o.opponent_id <> p.team_id) AS elsewhere
    FROM played AS p
), shares AS (
    SELECT season, team_id, count(*) AS games_played, avg(outcome) AS win_share, avg(elsewhere) AS opponent_share
    FROM met GROUP BY season, team_id
)
SELECT *,
       (SELECT avg(o.opponent_share)
        FROM played AS p JOIN shares AS o ON o.season = p.season AND o.team_id = p.opponent_id
        WHERE p.season = s.season AND p.team_id = s.team_id) AS second_order_share
FROM shares AS s
