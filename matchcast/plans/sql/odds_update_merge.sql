-- uses: chosen_corrections
SELECT o.schedule_date, o.team_home, o.team_away, o.team_favorite_id, o.spread_favorite,
  coalesce(o.over_under_line, c.over_under_line) AS over_under_line,
  c.home_team_spread AS home_team_spread_update
FROM (SELECT DISTINCT schedule_date, team_home, team_away, team_favorite_id, spread_favorite,
             over_under_line FROM odds) o
LEFT JOIN chosen_corrections c
  ON o.schedule_date = c.schedule_date AND o.team_home = c.team_home AND o.team_away = c.team_away
