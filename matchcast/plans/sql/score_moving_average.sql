-- uses: team_week_scores
SELECT team_id, schedule_season, schedule_week, score,
  avg(score) OVER (PARTITION BY team_id, schedule_season ORDER BY schedule_week
                   ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sma
FROM team_week_scores
