-- Each team's pool, by following the links between teams as far as they go.
WITH RECURSIVE members AS (
    SELECT team_id, player_id FROM player_game_stats WHERE team_id IS NOT NULL
    GROUP BY team_id, player_id HAVING count(DISTINCT game_id) >= 3
), links AS (
    SELECT DISTINCT a.team_id AS reached, b.team_id AS further FROM members AS a JOIN members AS b USING (player_id)
), reach AS (
    SELECT team_id, team_id AS reached FROM player_game_stats WHERE team_id IS NOT NULL
    UNION
    SELECT team_id, further FROM reach JOIN links USING (reached)
)
SELECT team_id, min(reached) AS pool_id, count(*) AS pool_teams FROM reach GROUP BY team_id
