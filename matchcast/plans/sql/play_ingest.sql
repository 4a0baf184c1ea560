SELECT DISTINCT play_id, game_id, season, week, posteam, defteam, play_type, rush_attempt,
  pass_attempt, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa, "desc",
  timezone('UTC', loaded_at) AS loaded_at
FROM plays
WHERE game_id IS NOT NULL AND season IS NOT NULL AND week IS NOT NULL
  AND (rush_attempt IS NULL OR rush_attempt IN (0, 1))
  AND (pass_attempt IS NULL OR pass_attempt IN (0, 1))
