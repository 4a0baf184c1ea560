-- uses: week_label_map
SELECT DISTINCT s.schedule_date, s.schedule_season, m.week AS schedule_week,
  h.team_id AS team_home_id, a.team_id AS team_away_id
FROM schedule s
JOIN week_label_map m
  ON s.schedule_week = m.schedule_week AND s.schedule_season = m.schedule_season AND m.readable
LEFT JOIN team_names h ON s.team_home = h.team_name
LEFT JOIN team_names a ON s.team_away = a.team_name
WHERE s.schedule_season >= 2000
