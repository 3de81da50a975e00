-- Each team's last snapshot as of the first of each month, ranked in its division.
WITH days AS (
    SELECT unnest(generate_series(DATE '2022-11-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS as_of_date
), standings AS (
    SELECT * FROM days JOIN standings_snapshot ON snapshot_date <= as_of_date
    WHERE season IS NOT NULL AND team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of_date, season, team_id ORDER BY snapshot_date DESC, id DESC) = 1
)
SELECT as_of_date, season, team_id, division, snapshot_date, wins, losses, ot_losses, points,
       (rank() OVER (PARTITION BY as_of_date, season, division
                     ORDER BY points DESC NULLS LAST, wins DESC NULLS LAST))::INT AS division_rank
FROM standings LEFT JOIN teams USING (team_id)
