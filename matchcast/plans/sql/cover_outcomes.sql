-- uses: game_results, game_lines
SELECT r.schedule_date, r.team_home_id, r.team_away_id, r.total, l.over_under_line,
  CASE WHEN r.total < l.over_under_line THEN 1 WHEN r.total >= l.over_under_line THEN 0 END AS under_cover,
  l.home_team_spread,
  CASE WHEN l.home_team_spread + r.score_home > r.score_away THEN 1
       WHEN l.home_team_spread + r.score_home <= r.score_away THEN 0 END AS home_cover
FROM game_results r
LEFT JOIN game_lines l
  ON r.schedule_date = l.schedule_date AND r.team_home_id = l.team_home_id
 AND r.team_away_id = l.team_away_id
WHERE r.team_home_id IS NOT NULL AND r.team_away_id IS NOT NULL
