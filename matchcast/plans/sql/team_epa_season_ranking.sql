-- uses: clean_play_rows
SELECT season, posteam, n_plays, mean_epa,
  CAST(rank() OVER (PARTITION BY season ORDER BY mean_epa DESC) AS INTEGER) AS rank
FROM (
  SELECT season, posteam, count(*) AS n_plays, avg(epa) AS mean_epa
  FROM clean_play_rows
  WHERE posteam IS NOT NULL AND (rush_attempt = 1 OR pass_attempt = 1) AND epa IS NOT NULL
  GROUP BY season, posteam
)
