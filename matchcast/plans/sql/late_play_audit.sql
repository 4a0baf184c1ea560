-- uses: clean_play_rows
SELECT season, week, count(*) AS n_plays,
  count(*) FILTER (WHERE delay_days > 1) AS n_late, max(delay_days) AS max_delay_days
FROM (
  SELECT season, week,
    CAST(CAST(timezone('UTC', loaded_at) AS DATE) - game_date AS INTEGER) AS delay_days
  FROM clean_play_rows
)
GROUP BY season, week
