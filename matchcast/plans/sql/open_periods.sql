-- uses: matchup_form_features
SELECT season_week, count(*) AS n_games,
  count(*) FILTER (WHERE score_home IS NULL OR score_away IS NULL) AS n_unplayed,
  min(schedule_date) AS first_date, max(schedule_date) AS last_date
FROM matchup_form_features
WHERE season_week IS NOT NULL
GROUP BY season_week
HAVING count(*) FILTER (WHERE score_home IS NULL OR score_away IS NULL) > 0
