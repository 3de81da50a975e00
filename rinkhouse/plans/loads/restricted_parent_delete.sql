-- The inactive teams and players, and how many values refer to each.
WITH attempts AS (
    SELECT 'teams' AS parent_table, team_id AS parent_id FROM teams WHERE NOT active
    UNION ALL SELECT 'players', player_id FROM players WHERE NOT active
), referring AS (
    SELECT 'teams' AS parent_table, team_id AS parent_id FROM players
    UNION ALL SELECT 'teams', home_team_id FROM games
    UNION ALL SELECT 'teams', away_team_id FROM games
    UNION ALL SELECT 'teams', team_id FROM player_game_stats
    UNION ALL SELECT 'teams', team_id FROM team_game_stats
    UNION ALL SELECT 'teams', team_id FROM standings_snapshot
    UNION ALL SELECT 'players', player_id FROM player_game_stats
)
SELECT parent_table, parent_id, count(referring.parent_id) AS reference_count, reference_count = 0 AS deleted
FROM attempts LEFT JOIN referring USING (parent_table, parent_id)
GROUP BY parent_table, parent_id
