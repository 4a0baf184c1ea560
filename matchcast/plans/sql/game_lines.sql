-- uses: odds_lines, chosen_corrections
SELECT * FROM (
  SELECT DISTINCT o.schedule_date, o.schedule_season,
    concat_ws('_', CAST(o.schedule_season AS VARCHAR), o.schedule_week) AS season_week,
    o.team_home_id, o.team_away_id,
    coalesce(o.base_home_spread, c.home_team_spread) AS home_team_spread,
    coalesce(o.over_under_line, c.over_under_line) AS over_under_line
  FROM odds_lines o
  LEFT JOIN chosen_corrections c
    ON o.schedule_date = c.schedule_date AND o.team_home = c.team_home AND o.team_away = c.team_away
  WHERE o.team_home_id IS NOT NULL AND o.team_away_id IS NOT NULL
)
QUALIFY count(*) OVER (PARTITION BY schedule_date, team_home_id, team_away_id) = 1
