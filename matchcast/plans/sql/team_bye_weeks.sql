-- uses: clean_schedule
WITH sides AS (
  SELECT team_home_id AS team_id, schedule_season, schedule_week FROM clean_schedule
  WHERE team_home_id IS NOT NULL AND team_away_id IS NOT NULL
  UNION ALL
  SELECT team_away_id, schedule_season, schedule_week FROM clean_schedule
  WHERE team_home_id IS NOT NULL AND team_away_id IS NOT NULL
),
span AS (
  SELECT team_id, schedule_season, max(schedule_week) AS last_week FROM sides
  WHERE schedule_week <= CASE WHEN schedule_season >= 2021 THEN 18 ELSE 17 END
  GROUP BY team_id, schedule_season
)
SELECT s.team_id, s.schedule_season, CAST(w.week AS INTEGER) AS week
FROM span s, LATERAL (SELECT unnest(range(1, s.last_week + 1)) AS week) w
WHERE NOT EXISTS (SELECT 1 FROM sides x WHERE x.team_id = s.team_id
                  AND x.schedule_season = s.schedule_season AND x.schedule_week = w.week)
