-- The games whose winner trailed on the way.
WITH scores AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at, update_id) AS n,
           home_score::BIGINT - away_score AS margin
    FROM (SELECT DISTINCT * FROM game_updates)
    WHERE game_id IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL
), endings AS (
    SELECT game_id, min(n) AS first_final, max(n) AS last_final,
           arg_max(home_score, n) AS final_home, arg_max(away_score, n) AS final_away
    FROM scores WHERE status = 'final' GROUP BY game_id
), course AS (
    SELECT *, sign(margin) <> lag(sign(margin)) OVER (PARTITION BY game_id ORDER BY n) AS changed
    FROM scores JOIN endings USING (game_id)
    WHERE final_home <> final_away AND margin <> 0 AND (status = 'live' AND n < first_final OR n = last_final)
)
SELECT game_id, IF(final_home > final_away, 'home', 'away') AS winner,
       final_home AS home_score, final_away AS away_score,
       max(IF(final_home > final_away, -margin, margin)) AS max_deficit, count(*) FILTER (changed) AS lead_changes
FROM course
GROUP BY game_id, final_home, final_away
HAVING max_deficit >= 1
