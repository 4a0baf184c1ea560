-- uses: dynamic_span_epa, forecast_horizon
SELECT series, CAST(rank AS INTEGER) AS rank, team, value FROM (
  SELECT d.series, d.team, d.ewma_dynamic_window AS value,
    row_number() OVER (PARTITION BY d.series ORDER BY d.ewma_dynamic_window DESC, d.team ASC) AS rank
  FROM dynamic_span_epa d
  JOIN (SELECT DISTINCT series, current_season, forecast_week FROM forecast_horizon) h
    ON d.series = h.series AND d.season = h.current_season AND d.week = h.forecast_week
  WHERE d.ewma_dynamic_window IS NOT NULL
)
WHERE rank <= 5
