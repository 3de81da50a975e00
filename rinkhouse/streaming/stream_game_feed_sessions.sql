-- Each game's stretches of updates at most 30 minutes apart.
WITH gaps AS (
    SELECT *, updated_at > lag(updated_at) OVER (PARTITION BY game_id ORDER BY updated_at) + INTERVAL 30 MINUTE AS gap
    FROM (SELECT DISTINCT * FROM game_updates)
    WHERE game_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY game_id ORDER BY updated_at) AS session_no FROM gaps
)
SELECT game_id, min(updated_at) AS session_start, max(updated_at) AS session_end, count(*) AS updates,
       count(*) FILTER (status = 'final') > 0 AS saw_final
FROM numbered
GROUP BY game_id, session_no
