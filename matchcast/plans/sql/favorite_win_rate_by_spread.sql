-- uses: covered_games
SELECT CAST(least(floor(abs(home_team_spread)), 14) AS INTEGER) AS bucket, count(*) AS n_games,
  count(*) FILTER (WHERE (home_team_spread < 0 AND score_home > score_away)
                      OR (home_team_spread > 0 AND score_away > score_home)) AS n_favorite_wins,
  (count(*) FILTER (WHERE (home_team_spread < 0 AND score_home > score_away)
                       OR (home_team_spread > 0 AND score_away > score_home)))::DOUBLE / count(*) AS favorite_win_rate
FROM covered_games
WHERE home_team_spread IS NOT NULL AND home_team_spread <> 0
  AND score_home IS NOT NULL AND score_away IS NOT NULL
GROUP BY 1
