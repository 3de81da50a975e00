-- Each feed's events and repeats by whole days behind the latest earlier arrival.
WITH arrivals AS (
    SELECT 'api_responses' AS feed, request_id AS id, requested_at AS moment FROM api_responses
    UNION ALL SELECT 'player_updates', update_id, updated_at FROM player_updates
    UNION ALL SELECT 'game_updates', update_id, updated_at FROM game_updates
    UNION ALL SELECT 'boxscore_lines', line_id, recorded_at FROM boxscore_lines
), measured AS (
    SELECT *, max(epoch_us(moment)) OVER (PARTITION BY feed ORDER BY id) - epoch_us(moment) AS behind FROM arrivals
)
SELECT feed, behind // 86400000000 AS days_late, count(DISTINCT id) AS events, count(*) - events AS repeats
FROM measured
GROUP BY feed, days_late
