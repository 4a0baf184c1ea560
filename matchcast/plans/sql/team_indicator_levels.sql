-- uses: matchup_form_features
SELECT side, team_id, side || '_' || team_id AS column_name,
  team_id = min(team_id) OVER (PARTITION BY side) AS dropped
FROM (
  SELECT DISTINCT 'home' AS side, team_home_id AS team_id FROM matchup_form_features WHERE team_home_id IS NOT NULL
  UNION
  SELECT DISTINCT 'away', team_away_id FROM matchup_form_features WHERE team_away_id IS NOT NULL
)
