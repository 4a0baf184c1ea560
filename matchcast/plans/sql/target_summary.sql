-- uses: matchup_form_features
SELECT 'home_team_win' AS "column", count(CAST(home_team_win AS DOUBLE)) AS count, avg(CAST(home_team_win AS DOUBLE)) AS mean, stddev_samp(CAST(home_team_win AS DOUBLE)) AS std,
  min(CAST(home_team_win AS DOUBLE)) AS min, quantile_cont(CAST(home_team_win AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(home_team_win AS DOUBLE), 0.5) AS q50,
  quantile_cont(CAST(home_team_win AS DOUBLE), 0.75) AS q75, max(CAST(home_team_win AS DOUBLE)) AS max
FROM matchup_form_features
UNION ALL
SELECT 'home_team_spread' AS "column", count(CAST(home_team_spread AS DOUBLE)) AS count, avg(CAST(home_team_spread AS DOUBLE)) AS mean, stddev_samp(CAST(home_team_spread AS DOUBLE)) AS std,
  min(CAST(home_team_spread AS DOUBLE)) AS min, quantile_cont(CAST(home_team_spread AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(home_team_spread AS DOUBLE), 0.5) AS q50,
  quantile_cont(CAST(home_team_spread AS DOUBLE), 0.75) AS q75, max(CAST(home_team_spread AS DOUBLE)) AS max
FROM matchup_form_features
UNION ALL
SELECT 'over_under_line' AS "column", count(CAST(over_under_line AS DOUBLE)) AS count, avg(CAST(over_under_line AS DOUBLE)) AS mean, stddev_samp(CAST(over_under_line AS DOUBLE)) AS std,
  min(CAST(over_under_line AS DOUBLE)) AS min, quantile_cont(CAST(over_under_line AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(over_under_line AS DOUBLE), 0.5) AS q50,
  quantile_cont(CAST(over_under_line AS DOUBLE), 0.75) AS q75, max(CAST(over_under_line AS DOUBLE)) AS max
FROM matchup_form_features
