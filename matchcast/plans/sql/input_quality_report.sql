SELECT table_name, n_rows, n_distinct_rows, n_rows - n_distinct_rows AS n_repeated FROM (
SELECT 'team_names' AS table_name, (SELECT count(*) FROM team_names) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM team_names)) AS n_distinct_rows
UNION ALL
SELECT 'schedule' AS table_name, (SELECT count(*) FROM schedule) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule)) AS n_distinct_rows
UNION ALL
SELECT 'ratings' AS table_name, (SELECT count(*) FROM ratings) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS n_distinct_rows
UNION ALL
SELECT 'efficiency' AS table_name, (SELECT count(*) FROM efficiency) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM efficiency)) AS n_distinct_rows
UNION ALL
SELECT 'odds' AS table_name, (SELECT count(*) FROM odds) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM odds)) AS n_distinct_rows
UNION ALL
SELECT 'odds_updates' AS table_name, (SELECT count(*) FROM odds_updates) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM odds_updates)) AS n_distinct_rows
UNION ALL
SELECT 'plays' AS table_name, (SELECT count(*) FROM plays) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM plays)) AS n_distinct_rows
)
