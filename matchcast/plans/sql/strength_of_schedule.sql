-- uses: game_results
SELECT team_id, schedule_season, count(opp_elo) AS n_games, avg(opp_elo) AS mean_opponent_elo
FROM (
  SELECT team_home_id AS team_id, schedule_season, elo_away_pre AS opp_elo FROM game_results
  WHERE team_home_id IS NOT NULL AND team_away_id IS NOT NULL
  UNION ALL
  SELECT team_away_id, schedule_season, elo_home_pre FROM game_results
  WHERE team_home_id IS NOT NULL AND team_away_id IS NOT NULL
)
GROUP BY team_id, schedule_season
