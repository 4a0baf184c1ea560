-- uses: game_feature_table, team_form_series
SELECT g.*,
  h.ewma_dynamic_window_rushing_offense AS ewma_dynamic_window_rushing_offense_home,
  h.ewma_dynamic_window_passing_offense AS ewma_dynamic_window_passing_offense_home,
  h.ewma_dynamic_window_rushing_defense AS ewma_dynamic_window_rushing_defense_home,
  h.ewma_dynamic_window_passing_defense AS ewma_dynamic_window_passing_defense_home,
  a.ewma_dynamic_window_rushing_offense AS ewma_dynamic_window_rushing_offense_away,
  a.ewma_dynamic_window_passing_offense AS ewma_dynamic_window_passing_offense_away,
  a.ewma_dynamic_window_rushing_defense AS ewma_dynamic_window_rushing_defense_away,
  a.ewma_dynamic_window_passing_defense AS ewma_dynamic_window_passing_defense_away,
  h.ewma_dynamic_window_rushing_offense - a.ewma_dynamic_window_rushing_offense AS matchup_h_a_delta_rush_off,
  h.ewma_dynamic_window_passing_offense - a.ewma_dynamic_window_passing_offense AS matchup_h_a_delta_pass_off,
  h.ewma_dynamic_window_rushing_defense - a.ewma_dynamic_window_rushing_defense AS matchup_h_a_delta_rush_def,
  h.ewma_dynamic_window_passing_defense - a.ewma_dynamic_window_passing_defense AS matchup_h_a_delta_pass_def
FROM game_feature_table g
LEFT JOIN team_form_series h
  ON g.team_home_id = h.team AND g.schedule_season = h.season AND g.schedule_week = h.week
LEFT JOIN team_form_series a
  ON g.team_away_id = a.team AND g.schedule_season = a.season AND g.schedule_week = a.week
