-- Each line with its player's last update at or before it.
SELECT line_id, l.player_id, l.team_id, update_id, u.team_id AS roster_team_id, l.team_id = u.team_id AS on_roster
FROM boxscore_lines AS l LEFT JOIN player_updates AS u ON u.player_id = l.player_id AND updated_at <= recorded_at
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC, update_id DESC) = 1
