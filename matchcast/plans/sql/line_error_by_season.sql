-- uses: covered_games
SELECT schedule_season,
  count(abs(total - over_under_line)) AS n_total, avg(abs(total - over_under_line)) AS mean_total_error,
  count(abs(score_home - score_away + home_team_spread)) AS n_spread,
  avg(abs(score_home - score_away + home_team_spread)) AS mean_spread_error
FROM covered_games
GROUP BY schedule_season
