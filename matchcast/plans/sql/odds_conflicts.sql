-- uses: odds_lines, chosen_corrections
SELECT o.schedule_date, o.team_home, o.team_away, o.base_home_spread,
  c.home_team_spread AS update_home_spread, o.over_under_line AS base_over_under,
  c.over_under_line AS update_over_under
FROM odds_lines o
JOIN chosen_corrections c
  ON o.schedule_date = c.schedule_date AND o.team_home = c.team_home AND o.team_away = c.team_away
WHERE c.home_team_spread <> o.base_home_spread OR c.over_under_line <> o.over_under_line
