-- uses: clean_play_rows
SELECT series, team, season, week, avg(epa) AS epa, count(*) AS n_plays
FROM (
  SELECT 'rushing_offense' AS series, posteam AS team, season, week, epa FROM clean_play_rows WHERE rush_attempt = 1
  UNION ALL SELECT 'passing_offense', posteam, season, week, epa FROM clean_play_rows WHERE pass_attempt = 1
  UNION ALL SELECT 'rushing_defense', defteam, season, week, epa FROM clean_play_rows WHERE rush_attempt = 1
  UNION ALL SELECT 'passing_defense', defteam, season, week, epa FROM clean_play_rows WHERE pass_attempt = 1
)
WHERE team IS NOT NULL
GROUP BY series, team, season, week
