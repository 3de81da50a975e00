-- The calendar years that each season spans.
SELECT season, min(year(game_date))::INT AS start_year, max(year(game_date))::INT AS end_year
FROM games
WHERE season IS NOT NULL
GROUP BY season
