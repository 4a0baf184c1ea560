-- uses: clean_schedule
SELECT g.schedule_date, g.schedule_season, g.schedule_week, g.team_home_id, g.team_away_id,
  EXISTS (SELECT 1 FROM ratings r WHERE r.date = g.schedule_date
          AND r.team1 = g.team_away_id AND r.team2 = g.team_home_id) AS swapped
FROM clean_schedule g
WHERE g.team_home_id IS NOT NULL AND g.team_away_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.date = g.schedule_date
                  AND r.team1 = g.team_home_id AND r.team2 = g.team_away_id)
