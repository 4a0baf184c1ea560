-- One row per play with NaN efficiency made NULL (helper).
SELECT DISTINCT play_id, game_id, season, week, game_date, home_team, away_team, posteam, defteam,
  rush_attempt, pass_attempt, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa, loaded_at
FROM plays
