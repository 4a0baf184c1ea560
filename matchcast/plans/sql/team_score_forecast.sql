-- uses: score_moving_average
SELECT team_id, schedule_season, schedule_week, score, sma, ewma_type1, ewma_type2,
  coalesce(lag(ewma_type2) OVER (PARTITION BY team_id ORDER BY schedule_season, schedule_week),
           ewma_type1) AS score_forecast
FROM (
  SELECT *, round(0.4 * score + 0.6 * lag(ewma_type1) OVER (PARTITION BY team_id
                 ORDER BY schedule_season, schedule_week), 2) AS ewma_type2
  FROM (
    SELECT *, round(0.4 * score + 0.6 * lag(sma) OVER (PARTITION BY team_id
                   ORDER BY schedule_season, schedule_week), 2) AS ewma_type1
    FROM score_moving_average
  )
)
