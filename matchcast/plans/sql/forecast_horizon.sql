-- uses: team_week_epa
SELECT t.series, t.team, c.current_season, max(t.week) AS last_week, f.forecast_week
FROM team_week_epa t
JOIN (SELECT series, max(season) AS current_season FROM team_week_epa GROUP BY series) c
  ON t.series = c.series AND t.season = c.current_season
JOIN (SELECT w.series, max(w.week) + 1 AS forecast_week
      FROM team_week_epa w
      JOIN (SELECT series, max(season) AS s FROM team_week_epa GROUP BY series) m
        ON w.series = m.series AND w.season = m.s
      GROUP BY w.series) f
  ON t.series = f.series
GROUP BY t.series, t.team, c.current_season, f.forecast_week
