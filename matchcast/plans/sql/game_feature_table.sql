-- uses: game_results, team_score_forecast, efficiency_rows, game_lines
SELECT r.schedule_date, r.schedule_season, r.schedule_week, l.season_week,
  r.team_home_id, r.team_away_id, r.score_home, r.score_away, r.total, r.home_team_win,
  r.elo_home_pre, r.elo_away_pre, r.elo_home_pre - r.elo_away_pre AS matchup_h_a_delta_elo_pre,
  r.home_qb_value_pre, r.away_qb_value_pre,
  r.home_qb_value_pre - r.away_qb_value_pre AS matchup_h_a_delta_qb_value_pre,
  r.home_qb_adj, r.away_qb_adj, r.home_qb_adj - r.away_qb_adj AS matchup_h_a_delta_qb_adj,
  fh.score_forecast AS score_home_ewma, fa.score_forecast AS score_away_ewma,
  h.wins AS home_wins, a.wins AS away_wins, h.wins - a.wins AS matchup_h_a_delta_wins,
  h.losses AS home_losses, a.losses AS away_losses, h.losses - a.losses AS matchup_h_a_delta_losses,
  h.weighted_dvoa AS h_tot_wght_dvoa, a.weighted_dvoa AS a_tot_wght_dvoa,
  h.weighted_dvoa - a.weighted_dvoa AS matchup_h_a_delta_tot_wght_dvoa,
  h.off_weighted_dvoa AS h_off_wght_dvoa, a.off_weighted_dvoa AS a_off_wght_dvoa,
  h.off_weighted_dvoa - a.off_weighted_dvoa AS matchup_h_a_delta_off_wght_dvoa,
  h.def_weighted_dvoa AS h_def_wght_dvoa, a.def_weighted_dvoa AS a_def_wght_dvoa,
  h.def_weighted_dvoa - a.def_weighted_dvoa AS matchup_h_a_delta_def_wght_dvoa,
  h.st_weighted_dvoa AS h_st_wght_dvoa, a.st_weighted_dvoa AS a_st_wght_dvoa,
  h.st_weighted_dvoa - a.st_weighted_dvoa AS matchup_h_a_delta_st_wght_dvoa,
  l.over_under_line,
  CASE WHEN r.total < l.over_under_line THEN 1 WHEN r.total >= l.over_under_line THEN 0 END AS under_cover,
  l.home_team_spread,
  CASE WHEN l.home_team_spread + r.score_home > r.score_away THEN 1
       WHEN l.home_team_spread + r.score_home <= r.score_away THEN 0 END AS home_cover
FROM game_results r
LEFT JOIN team_score_forecast fh
  ON r.schedule_season = fh.schedule_season AND r.schedule_week = fh.schedule_week AND r.team_home_id = fh.team_id
LEFT JOIN team_score_forecast fa
  ON r.schedule_season = fa.schedule_season AND r.schedule_week = fa.schedule_week AND r.team_away_id = fa.team_id
LEFT JOIN efficiency_rows h
  ON r.schedule_season = h.season AND r.schedule_week = h.week AND r.team_home_id = h.team
LEFT JOIN efficiency_rows a
  ON r.schedule_season = a.season AND r.schedule_week = a.week AND r.team_away_id = a.team
LEFT JOIN game_lines l
  ON r.schedule_date = l.schedule_date AND r.team_home_id = l.team_home_id AND r.team_away_id = l.team_away_id
WHERE h.weighted_dvoa IS NOT NULL AND r.elo_home_pre IS NOT NULL
  AND fh.score_forecast IS NOT NULL AND fa.score_forecast IS NOT NULL
