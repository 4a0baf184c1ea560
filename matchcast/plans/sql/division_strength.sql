-- uses: game_results
WITH d AS (SELECT DISTINCT season, team_id, division FROM divisions WHERE season >= 2000 AND division IS NOT NULL),
p AS (SELECT schedule_season AS season, team_home_id AS team_id, team_away_id AS rival_id, elo_home_pre AS elo,
        score_home - score_away AS margin FROM game_results WHERE team_home_id IS NOT NULL AND team_away_id IS NOT NULL
      UNION ALL SELECT schedule_season, team_away_id, team_home_id, elo_away_pre, score_away - score_home
      FROM game_results WHERE team_home_id IS NOT NULL AND team_away_id IS NOT NULL),
e AS (SELECT season, team_id, avg(elo) AS elo FROM p GROUP BY ALL),
w AS (SELECT p.season, d.division, count(*) FILTER (margin > 0) AS wins, count(*) FILTER (margin < 0) AS losses,
        count(*) FILTER (margin = 0) AS ties
      FROM p JOIN d ON p.season = d.season AND p.team_id = d.team_id
      JOIN d o ON p.season = o.season AND p.rival_id = o.team_id AND o.division <> d.division GROUP BY ALL)
SELECT d.season, d.division, count(*) AS n_teams, avg(e.elo) AS mean_elo, coalesce(any_value(w.wins), 0) AS wins,
  coalesce(any_value(w.losses), 0) AS losses, coalesce(any_value(w.ties), 0) AS ties
FROM d LEFT JOIN e ON d.season = e.season AND d.team_id = e.team_id
LEFT JOIN w ON d.season = w.season AND d.division = w.division GROUP BY d.season, d.division
