-- uses: game_feature_table
SELECT schedule_date, team_home_id, team_away_id, season_week, over_under_line, home_team_spread
FROM game_feature_table
