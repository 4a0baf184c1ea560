WITH s AS (SELECT DISTINCT * FROM schedule WHERE schedule_season >= 2000),
o AS (SELECT DISTINCT * FROM odds WHERE schedule_season >= 2000),
used AS (
  SELECT 'schedule' AS source, team_name, count(*) AS n_rows FROM (
    SELECT s.*, n.name AS team_name FROM s, LATERAL (SELECT DISTINCT unnest([s.team_home, s.team_away]) AS name) n
  ) WHERE team_name IS NOT NULL GROUP BY team_name
  UNION ALL
  SELECT 'odds', team_name, count(*) FROM (
    SELECT o.*, n.name AS team_name FROM o, LATERAL (SELECT DISTINCT unnest([o.team_home, o.team_away]) AS name) n
  ) WHERE team_name IS NOT NULL GROUP BY team_name
)
SELECT source, team_name, n_rows FROM used
WHERE team_name NOT IN (SELECT team_name FROM team_names)
