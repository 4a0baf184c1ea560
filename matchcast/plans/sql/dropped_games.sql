-- uses: week_label_map, game_results, team_score_forecast
WITH s AS (SELECT DISTINCT s.schedule_date, s.team_home, s.team_away, s.schedule_season, s.schedule_week,
             m.week, h.team_id AS home_id, a.team_id AS away_id
           FROM schedule s
           LEFT JOIN week_label_map m ON m.schedule_season = s.schedule_season
             AND m.schedule_week IS NOT DISTINCT FROM s.schedule_week
           LEFT JOIN team_names h ON h.team_name = s.team_home
           LEFT JOIN team_names a ON a.team_name = s.team_away
           WHERE s.schedule_season >= 2000),
r AS (SELECT *, CASE
        WHEN week IS NULL THEN 'week'
        WHEN home_id IS NULL OR away_id IS NULL THEN 'name'
        WHEN NOT EXISTS (SELECT 1 FROM game_results g WHERE g.schedule_date = s.schedule_date
          AND g.team_home_id = home_id AND g.team_away_id = away_id AND g.elo_home_pre IS NOT NULL) THEN 'ratings'
        WHEN NOT EXISTS (SELECT 1 FROM efficiency e WHERE e.season = s.schedule_season AND e.week = s.week
          AND e.team = home_id AND e.weighted_dvoa IS NOT NULL) THEN 'efficiency'
        WHEN 2 > (SELECT count(*) FROM team_score_forecast f WHERE f.schedule_season = s.schedule_season
          AND f.schedule_week = s.week AND f.team_id IN (home_id, away_id) AND f.score_forecast IS NOT NULL) THEN 'score'
        END AS reason FROM s)
SELECT schedule_date, team_home, team_away, schedule_season, schedule_week, reason FROM r WHERE reason IS NOT NULL
