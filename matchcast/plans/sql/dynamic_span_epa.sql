-- uses: team_week_epa, forecast_horizon
-- The weighted mean written as a self-join on position within each series and team.
SELECT a.series, a.team, a.season, a.week, a.epa, a.epa_shifted, a.span,
  sum(pow((a.span - 1.0) / (a.span + 1.0), a.pos - b.pos) * b.epa_shifted)
    / sum(pow((a.span - 1.0) / (a.span + 1.0), a.pos - b.pos)) AS ewma_dynamic_window
FROM (
  SELECT *, row_number() OVER w AS pos, lag(epa) OVER w AS epa_shifted, greatest(week, 10) AS span
  FROM (SELECT series, team, season, week, epa FROM team_week_epa
        UNION ALL
        SELECT series, team, current_season, forecast_week, NULL FROM forecast_horizon)
  WINDOW w AS (PARTITION BY series, team ORDER BY season, week)
) a
LEFT JOIN (
  SELECT series, team, row_number() OVER w AS pos, lag(epa) OVER w AS epa_shifted
  FROM (SELECT series, team, season, week, epa FROM team_week_epa
        UNION ALL
        SELECT series, team, current_season, forecast_week, NULL FROM forecast_horizon)
  WINDOW w AS (PARTITION BY series, team ORDER BY season, week)
) b
  ON a.series = b.series AND a.team = b.team AND b.pos <= a.pos AND b.epa_shifted IS NOT NULL
GROUP BY a.series, a.team, a.season, a.week, a.epa, a.epa_shifted, a.span
