-- uses: game_results
SELECT team_id, schedule_season, schedule_week, CAST(sum(pts) AS BIGINT) AS score
FROM (
  SELECT team_home_id AS team_id, schedule_season, schedule_week, score_home AS pts FROM game_results
  UNION ALL
  SELECT team_away_id, schedule_season, schedule_week, score_away FROM game_results
)
WHERE team_id IS NOT NULL
GROUP BY team_id, schedule_season, schedule_week
