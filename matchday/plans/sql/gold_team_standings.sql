SELECT t.run_id, t.team_id AS team_key, t.team_name, t.team_country, t.team_founded,
       s.league_id, s.team_id, s.overall_league_position
FROM api2_teams t
LEFT JOIN api2_standings s ON s.run_id = t.run_id AND s.team_id = t.team_id
