-- uses: game_results, clean_play_rows
WITH p AS (
  SELECT game_date AS schedule_date, home_team AS team_home_id, away_team AS team_away_id,
    count(DISTINCT play_id) AS n_plays
  FROM clean_play_rows GROUP BY 1, 2, 3
),
g AS (
  SELECT DISTINCT schedule_date, team_home_id, team_away_id FROM game_results
  WHERE team_home_id IS NOT NULL AND team_away_id IS NOT NULL AND score_home IS NOT NULL AND score_away IS NOT NULL
)
SELECT g.schedule_date, g.team_home_id, g.team_away_id, true AS in_schedule, CAST(0 AS BIGINT) AS n_plays
FROM g WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.schedule_date = g.schedule_date
                         AND p.team_home_id = g.team_home_id AND p.team_away_id = g.team_away_id)
UNION ALL
SELECT p.schedule_date, p.team_home_id, p.team_away_id, false, p.n_plays
FROM p WHERE NOT EXISTS (SELECT 1 FROM g WHERE p.schedule_date = g.schedule_date
                         AND p.team_home_id = g.team_home_id AND p.team_away_id = g.team_away_id)
