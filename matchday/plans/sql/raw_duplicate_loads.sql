SELECT 'api2_teams' AS table_name, (SELECT count(*) FROM api2_teams) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM api2_teams)) AS distinct_rows,
       (SELECT count(*) FROM api2_teams) - (SELECT count(*) FROM (SELECT DISTINCT * FROM api2_teams)) AS extra_copies
UNION ALL
SELECT 'api2_standings', (SELECT count(*) FROM api2_standings),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM api2_standings)),
       (SELECT count(*) FROM api2_standings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM api2_standings))
UNION ALL
SELECT 'api1_standings', (SELECT count(*) FROM api1_standings),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM api1_standings)),
       (SELECT count(*) FROM api1_standings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM api1_standings))
