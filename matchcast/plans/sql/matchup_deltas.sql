-- uses: matchup_form_features
SELECT schedule_date, team_home_id, team_away_id, matchup_h_a_delta_elo_pre,
  matchup_h_a_delta_qb_value_pre, matchup_h_a_delta_qb_adj, matchup_h_a_delta_wins,
  matchup_h_a_delta_losses, matchup_h_a_delta_tot_wght_dvoa, matchup_h_a_delta_off_wght_dvoa,
  matchup_h_a_delta_def_wght_dvoa, matchup_h_a_delta_st_wght_dvoa, matchup_h_a_delta_rush_off,
  matchup_h_a_delta_pass_off, matchup_h_a_delta_rush_def, matchup_h_a_delta_pass_def
FROM matchup_form_features
