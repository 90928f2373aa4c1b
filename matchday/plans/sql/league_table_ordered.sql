WITH pos AS (
    SELECT run_id, league_id, team_id, CAST(overall_league_position AS INTEGER) AS position
    FROM api2_standings WHERE regexp_full_match(overall_league_position, '[0-9]+')),
names AS (SELECT run_id, team_id, min(team_name) AS team_name FROM api2_teams GROUP BY run_id, team_id)
SELECT p.run_id, p.league_id,
       CAST(row_number() OVER (PARTITION BY p.run_id, p.league_id ORDER BY p.position, p.team_id) AS INTEGER) AS place,
       p.position, p.team_id, n.team_name
FROM pos p LEFT JOIN names n ON n.run_id = p.run_id AND n.team_id = p.team_id
