-- uses: clean_play_rows
SELECT posteam, season, count(*) AS n_plays,
  (count(*) FILTER (WHERE rush_attempt = 1))::DOUBLE / count(*) AS rush_share,
  (count(*) FILTER (WHERE pass_attempt = 1))::DOUBLE / count(*) AS pass_share,
  avg(epa) FILTER (WHERE rush_attempt = 1) AS rush_epa,
  avg(epa) FILTER (WHERE pass_attempt = 1) AS pass_epa
FROM clean_play_rows
WHERE posteam IS NOT NULL
GROUP BY posteam, season
