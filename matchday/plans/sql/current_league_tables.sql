WITH latest AS (SELECT league_id, max(run_id) AS run_id FROM api2_standings GROUP BY league_id),
names AS (SELECT run_id, team_id, min(team_name) AS team_name FROM api2_teams GROUP BY run_id, team_id)
SELECT s.league_id, s.run_id, s.team_id, s.overall_league_position, n.team_name
FROM api2_standings s
JOIN latest l ON l.league_id = s.league_id AND l.run_id = s.run_id
LEFT JOIN names n ON n.run_id = s.run_id AND n.team_id = s.team_id
