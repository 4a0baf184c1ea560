-- The applicable correction per game (helper, not a query of its own).
SELECT schedule_date, team_home, team_away, home_team_spread, over_under_line, updated_at
FROM (SELECT DISTINCT schedule_date, team_home, team_away, home_team_spread, over_under_line, updated_at
      FROM odds_updates)
QUALIFY row_number() OVER (PARTITION BY schedule_date, team_home, team_away
                           ORDER BY updated_at DESC, home_team_spread DESC NULLS LAST,
                                    over_under_line DESC NULLS LAST) = 1
