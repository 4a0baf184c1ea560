-- uses: game_results
SELECT team_id, schedule_season, count(*) AS games,
  count(*) FILTER (WHERE pf > pa) AS wins, count(*) FILTER (WHERE pf < pa) AS losses,
  count(*) FILTER (WHERE pf = pa) AS ties,
  CAST(sum(pf) AS BIGINT) AS points_for, CAST(sum(pa) AS BIGINT) AS points_against
FROM (
  SELECT team_home_id AS team_id, schedule_season, score_home AS pf, score_away AS pa FROM game_results
  WHERE team_home_id IS NOT NULL AND team_away_id IS NOT NULL AND score_home IS NOT NULL AND score_away IS NOT NULL
  UNION ALL
  SELECT team_away_id, schedule_season, score_away, score_home FROM game_results
  WHERE team_home_id IS NOT NULL AND team_away_id IS NOT NULL AND score_home IS NOT NULL AND score_away IS NOT NULL
)
GROUP BY team_id, schedule_season
