-- Each snapshot against the results before its date.
WITH results AS (
    SELECT * FROM games
    WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_team_id <> away_team_id
), sides AS (
    SELECT game_id, season, game_date, 'home' AS side, home_team_id AS team_id, away_team_id AS opponent_id,
           home_score AS scored, away_score AS conceded
    FROM results
    UNION ALL
    SELECT game_id, season, game_date, 'away', away_team_id, home_team_id, away_score, home_score FROM results
)
SELECT id, s.season, s.team_id, snapshot_date,
       count(*) FILTER (scored > conceded) AS game_wins, count(*) FILTER (scored < conceded) AS game_losses,
       wins - game_wins AS wins_gap, losses::BIGINT + ot_losses - game_losses AS losses_gap
FROM standings_snapshot AS s
LEFT JOIN sides ON sides.season = s.season AND sides.team_id = s.team_id AND game_date < snapshot_date
WHERE s.season IS NOT NULL AND s.team_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY id, s.season, s.team_id, snapshot_date, wins, losses, ot_losses
