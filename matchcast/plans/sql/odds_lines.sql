-- Odds from 2000 on with ids and the home-signed base spread (helper).
SELECT o.*, h.team_id AS team_home_id, a.team_id AS team_away_id,
  CASE WHEN trim(o.team_favorite_id) = h.team_id THEN o.spread_favorite
       WHEN trim(o.team_favorite_id) = a.team_id THEN -o.spread_favorite
       WHEN trim(o.team_favorite_id) = 'PICK' THEN 0.0 END AS base_home_spread
FROM (SELECT DISTINCT schedule_date, schedule_season, schedule_week, team_home, team_away,
             team_favorite_id, spread_favorite, over_under_line
      FROM odds WHERE schedule_season >= 2000) o
LEFT JOIN team_names h ON o.team_home = h.team_name
LEFT JOIN team_names a ON o.team_away = a.team_name
