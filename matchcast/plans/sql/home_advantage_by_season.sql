-- uses: game_results
SELECT schedule_season, count(*) AS n_games, avg(score_home - score_away) AS mean_home_margin,
  avg(home_team_win) AS home_win_rate
FROM game_results
WHERE score_home IS NOT NULL AND score_away IS NOT NULL AND neutral = 0
GROUP BY schedule_season
