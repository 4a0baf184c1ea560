-- uses: clean_schedule
WITH g AS (SELECT DISTINCT schedule_date, team_home_id, team_away_id FROM clean_schedule
           WHERE team_home_id IS NOT NULL AND team_away_id IS NOT NULL),
d AS (SELECT DISTINCT team_id, schedule_date FROM (
        SELECT team_home_id AS team_id, schedule_date FROM g
        UNION ALL SELECT team_away_id, schedule_date FROM g)),
r AS (SELECT team_id, schedule_date,
        CAST(schedule_date - lag(schedule_date) OVER (PARTITION BY team_id ORDER BY schedule_date) AS INTEGER) AS rest_days
      FROM d)
SELECT g.schedule_date, g.team_home_id, g.team_away_id, h.rest_days AS home_rest_days,
  a.rest_days AS away_rest_days, h.rest_days - a.rest_days AS rest_advantage
FROM g
LEFT JOIN r h ON h.team_id = g.team_home_id AND h.schedule_date = g.schedule_date
LEFT JOIN r a ON a.team_id = g.team_away_id AND a.schedule_date = g.schedule_date
