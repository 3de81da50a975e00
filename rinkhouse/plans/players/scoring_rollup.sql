-- Scoring at five levels, from a team up to everything.
SELECT (4 - grouping(season) - grouping(conference) - grouping(division) - grouping(team_id))::INT AS depth,
       season, conference, division, team_id, count(*) AS appearances,
       count(DISTINCT game_id) AS distinct_games, count(DISTINCT player_id) AS distinct_players,
       coalesce(sum(goals), 0)::BIGINT AS goals,
       coalesce(sum(assists), 0)::BIGINT AS assists,
       coalesce(sum(shots), 0)::BIGINT AS shots
FROM player_game_stats JOIN games USING (game_id) LEFT JOIN teams USING (team_id)
WHERE status = 'final'
GROUP BY ROLLUP (season, conference, division, team_id)
HAVING count(*) > 0
