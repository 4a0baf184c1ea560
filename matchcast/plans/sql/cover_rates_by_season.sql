-- uses: covered_games
SELECT schedule_season, count(under_cover) AS n_total_games, avg(under_cover) AS under_rate,
  count(home_cover) AS n_spread_games, avg(home_cover) AS home_cover_rate
FROM covered_games
GROUP BY schedule_season
