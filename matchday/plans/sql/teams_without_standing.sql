SELECT run_id, team_id, team_name, count(*) AS rows FROM api2_teams t
WHERE NOT EXISTS (SELECT 1 FROM api2_standings s WHERE s.run_id = t.run_id AND s.team_id = t.team_id)
GROUP BY run_id, team_id, team_name
