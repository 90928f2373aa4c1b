SELECT run_id, league_id, team_id, overall_league_position, count(*) AS rows FROM api2_standings s
WHERE NOT EXISTS (SELECT 1 FROM api2_teams t WHERE t.run_id = s.run_id AND t.team_id = s.team_id)
GROUP BY run_id, league_id, team_id, overall_league_position
