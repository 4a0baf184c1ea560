-- Week number of each raw week label and season (DuckDB).
SELECT schedule_week, schedule_season, week, week IS NOT NULL AS readable
FROM (
  SELECT schedule_week, schedule_season,
    CASE
      WHEN schedule_week IN ('Wildcard', 'WildCard') THEN 18 + CAST(schedule_season >= 2021 AS INTEGER)
      WHEN schedule_week = 'Division' THEN 19 + CAST(schedule_season >= 2021 AS INTEGER)
      WHEN schedule_week = 'Conference' THEN 20 + CAST(schedule_season >= 2021 AS INTEGER)
      WHEN schedule_week IN ('Superbowl', 'SuperBowl') THEN 21 + CAST(schedule_season >= 2021 AS INTEGER)
      WHEN regexp_full_match(trim(schedule_week), '[+-]?[0-9]+') THEN TRY_CAST(trim(schedule_week) AS INTEGER)
    END AS week
  FROM (SELECT DISTINCT schedule_week, schedule_season FROM schedule WHERE schedule_season >= 2000)
)
