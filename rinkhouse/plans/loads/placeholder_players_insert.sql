-- A stand-in for each unknown player with a line for a stored team.
SELECT player_id, '' AS full_name, NULL::VARCHAR AS position, team_id, NULL::DATE AS birth_date,
       NULL::VARCHAR AS nationality, true AS active
FROM boxscore_lines SEMI JOIN teams USING (team_id) ANTI JOIN players USING (player_id)
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY recorded_at DESC, line_id DESC) = 1
