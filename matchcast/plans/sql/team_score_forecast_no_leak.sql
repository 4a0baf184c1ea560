-- uses: team_score_forecast
SELECT team_id, schedule_season, schedule_week, score,
  lag(ewma_type2) OVER (PARTITION BY team_id ORDER BY schedule_season, schedule_week) AS score_forecast
FROM team_score_forecast
