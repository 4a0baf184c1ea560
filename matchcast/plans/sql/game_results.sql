-- uses: clean_schedule
SELECT g.schedule_date, g.schedule_season, g.schedule_week, g.team_home_id, g.team_away_id,
  r.score1 AS score_home, r.score2 AS score_away, r.score1 + r.score2 AS total,
  CASE WHEN r.score1 > r.score2 THEN 1 WHEN r.score1 <= r.score2 THEN 0 END AS home_team_win,
  CASE WHEN r.score1 > r.score2 THEN g.team_home_id
       WHEN r.score1 < r.score2 THEN g.team_away_id
       WHEN r.score1 = r.score2 THEN 'tie' END AS winning_team_id,
  abs(r.score1 - r.score2) AS winning_team_margin, r.neutral, r.playoff,
  r.elo1_pre AS elo_home_pre, r.elo2_pre AS elo_away_pre,
  r.qb1_value_pre AS home_qb_value_pre, r.qb2_value_pre AS away_qb_value_pre,
  r.qb1_adj AS home_qb_adj, r.qb2_adj AS away_qb_adj
FROM clean_schedule g
LEFT JOIN (SELECT DISTINCT date, team1, team2, score1, score2, neutral, playoff, elo1_pre, elo2_pre,
                  qb1_value_pre, qb2_value_pre, qb1_adj, qb2_adj FROM ratings) r
  ON g.schedule_date = r.date AND g.team_home_id = r.team1 AND g.team_away_id = r.team2
