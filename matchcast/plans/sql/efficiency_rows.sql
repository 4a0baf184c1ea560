-- uses: team_records
-- One efficiency row per team-week with the parsed record (helper).
SELECT e.*, r.wins, r.losses, r.ties
FROM (SELECT DISTINCT * FROM efficiency) e
JOIN team_records r ON e.season = r.season AND e.week = r.week AND e.team = r.team
