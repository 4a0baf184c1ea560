-- uses: covered_games
WITH c AS (SELECT *, score_home - score_away + home_team_spread AS miss FROM covered_games
           WHERE home_team_spread IS NOT NULL AND score_home IS NOT NULL AND score_away IS NOT NULL)
SELECT team_id, schedule_season, count(*) AS n_games, avg(signed_miss) AS mean_cover_margin,
  avg(abs(signed_miss)) AS mean_abs_miss
FROM (SELECT team_home_id AS team_id, schedule_season, miss AS signed_miss FROM c
      UNION ALL SELECT team_away_id, schedule_season, -miss FROM c)
GROUP BY team_id, schedule_season
