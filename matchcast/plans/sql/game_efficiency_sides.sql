-- uses: clean_schedule, efficiency_rows
SELECT g.schedule_date, g.team_home_id, g.team_away_id,
  h.wins AS home_wins,
  h.losses AS home_losses,
  h.ties AS home_ties,
  h.total_dvoa AS home_total_dvoa,
  h.total_dvoa_rank AS home_total_dvoa_rank,
  h.weighted_dvoa AS home_total_weighted_dvoa,
  h.weighted_dvoa_rank AS home_weighted_total_dvoa_rank,
  h.off_dvoa AS home_off_dvoa,
  h.off_dvoa_rank AS home_off_dvoa_rank,
  h.off_weighted_dvoa AS home_off_weighted_dvoa,
  h.off_weighted_dvoa_rank AS home_weighted_off_dvoa_rank,
  h.def_dvoa AS home_def_dvoa,
  h.def_dvoa_rank AS home_def_dvoa_rank,
  h.def_weighted_dvoa AS home_def_weighted_dvoa,
  h.def_weighted_dvoa_rank AS home_weighted_def_dvoa_rank,
  h.st_dvoa AS home_st_dvoa,
  h.st_dvoa_rank AS home_st_dvoa_rank,
  h.st_weighted_dvoa AS home_st_weighted_dvoa,
  h.st_weighted_dvoa_rank AS home_weighted_st_dvoa_rank,
  a.wins AS away_wins,
  a.losses AS away_losses,
  a.ties AS away_ties,
  a.total_dvoa AS away_total_dvoa,
  a.total_dvoa_rank AS away_total_dvoa_rank,
  a.weighted_dvoa AS away_total_weighted_dvoa,
  a.weighted_dvoa_rank AS away_weighted_total_dvoa_rank,
  a.off_dvoa AS away_off_dvoa,
  a.off_dvoa_rank AS away_off_dvoa_rank,
  a.off_weighted_dvoa AS away_off_weighted_dvoa,
  a.off_weighted_dvoa_rank AS away_weighted_off_dvoa_rank,
  a.def_dvoa AS away_def_dvoa,
  a.def_dvoa_rank AS away_def_dvoa_rank,
  a.def_weighted_dvoa AS away_def_weighted_dvoa,
  a.def_weighted_dvoa_rank AS away_weighted_def_dvoa_rank,
  a.st_dvoa AS away_st_dvoa,
  a.st_dvoa_rank AS away_st_dvoa_rank,
  a.st_weighted_dvoa AS away_st_weighted_dvoa,
  a.st_weighted_dvoa_rank AS away_weighted_st_dvoa_rank
FROM clean_schedule g
LEFT JOIN efficiency_rows h
  ON g.schedule_season = h.season AND g.schedule_week = h.week AND g.team_home_id = h.team
LEFT JOIN efficiency_rows a
  ON g.schedule_season = a.season AND g.schedule_week = a.week AND g.team_away_id = a.team
WHERE g.team_home_id IS NOT NULL AND g.team_away_id IS NOT NULL
