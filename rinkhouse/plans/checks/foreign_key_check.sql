-- The ids in the feeds that name nothing stored.
SELECT 'player_updates' AS feed, update_id AS row_id, 'team_id' AS column_name, team_id AS missing_id,
       'teams' AS parent_table
FROM player_updates WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams)
UNION
SELECT 'game_updates' AS feed, update_id AS row_id, 'home_team_id' AS column_name, home_team_id AS missing_id,
       'teams' AS parent_table
FROM game_updates WHERE home_team_id IS NOT NULL AND home_team_id NOT IN (SELECT team_id FROM teams)
UNION
SELECT 'game_updates' AS feed, update_id AS row_id, 'away_team_id' AS column_name, away_team_id AS missing_id,
       'teams' AS parent_table
FROM game_updates WHERE away_team_id IS NOT NULL AND away_team_id NOT IN (SELECT team_id FROM teams)
UNION
SELECT 'boxscore_lines' AS feed, line_id AS row_id, 'team_id' AS column_name, team_id AS missing_id,
       'teams' AS parent_table
FROM boxscore_lines WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams)
UNION
SELECT 'boxscore_lines' AS feed, line_id AS row_id, 'player_id' AS column_name, player_id AS missing_id,
       'players' AS parent_table
FROM boxscore_lines WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players)
UNION
SELECT 'boxscore_lines' AS feed, line_id AS row_id, 'game_id' AS column_name, game_id AS missing_id,
       'games' AS parent_table
FROM boxscore_lines WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games)
