-- uses: cover_outcomes, game_results
-- Cover outcomes with the season and scores of each game (helper).
SELECT c.*, r.schedule_season, r.score_home, r.score_away
FROM cover_outcomes c
JOIN game_results r
  ON c.schedule_date = r.schedule_date AND c.team_home_id = r.team_home_id AND c.team_away_id = r.team_away_id
