SELECT team_country, count(DISTINCT team_id) AS teams, count(*) AS rows FROM api2_teams GROUP BY team_country
