-- uses: dynamic_span_epa
SELECT CASE WHEN team = 'LA' THEN 'LAR' ELSE team END AS team, season, week,
  max(CASE WHEN series = 'rushing_offense' THEN ewma_dynamic_window END) AS ewma_dynamic_window_rushing_offense,
  max(CASE WHEN series = 'passing_offense' THEN ewma_dynamic_window END) AS ewma_dynamic_window_passing_offense,
  max(CASE WHEN series = 'rushing_defense' THEN ewma_dynamic_window END) AS ewma_dynamic_window_rushing_defense,
  max(CASE WHEN series = 'passing_defense' THEN ewma_dynamic_window END) AS ewma_dynamic_window_passing_defense
FROM dynamic_span_epa
GROUP BY team, season, week
HAVING count(DISTINCT series) = 4
