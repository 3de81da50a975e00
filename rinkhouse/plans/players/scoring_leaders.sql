-- The ten best scorers of each season and conference, with ties.
WITH totals AS (
    SELECT season, conference, player_id,
           coalesce(sum(goals), 0)::BIGINT AS goals,
           coalesce(sum(assists), 0)::BIGINT AS assists
    FROM player_game_stats JOIN games USING (game_id) JOIN teams USING (team_id)
    WHERE status = 'final' AND season IS NOT NULL AND player_id IS NOT NULL AND conference IS NOT NULL
    GROUP BY season, conference, player_id
)
SELECT season, conference, player_id, full_name, goals, assists, goals + assists AS points,
       (rank() OVER (PARTITION BY season, conference ORDER BY goals + assists DESC, goals DESC))::INT AS leader_rank
FROM totals LEFT JOIN players USING (player_id)
QUALIFY leader_rank <= 10
