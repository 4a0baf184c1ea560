SELECT DISTINCT play_id, game_id, season, week, posteam, defteam, play_type, rush_attempt,
  pass_attempt, epa, "desc", timezone('UTC', loaded_at) AS loaded_at,
  CASE WHEN game_id IS NULL THEN 'missing game_id'
       WHEN season IS NULL THEN 'missing season'
       WHEN week IS NULL THEN 'missing week'
       WHEN rush_attempt IS NOT NULL AND rush_attempt NOT IN (0, 1) THEN 'rush_attempt not 0, 1 or NULL'
       ELSE 'pass_attempt not 0, 1 or NULL' END AS reason
FROM plays
WHERE game_id IS NULL OR season IS NULL OR week IS NULL
   OR (rush_attempt IS NOT NULL AND rush_attempt NOT IN (0, 1))
   OR (pass_attempt IS NOT NULL AND pass_attempt NOT IN (0, 1))
