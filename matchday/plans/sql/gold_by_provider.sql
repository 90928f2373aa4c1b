WITH u_teams AS (
    SELECT 'api2' AS provider, run_id, team_id, team_name, team_country, team_founded, loaded_at FROM api2_teams
    UNION ALL
    SELECT 'api1', run_id, CAST(team_id AS VARCHAR), team_name, NULL, NULL, loaded_at FROM api1_standings), u_standings AS (
    SELECT 'api2' AS provider, run_id, league_id, team_id, overall_league_position, CAST(NULL AS BIGINT) AS season
    FROM api2_standings
    UNION ALL
    SELECT 'api1', run_id, CAST(league_id AS VARCHAR), CAST(team_id AS VARCHAR), CAST(rank AS VARCHAR), season
    FROM api1_standings)
SELECT t.provider, t.run_id, t.team_id AS team_key, t.team_name, t.team_country, t.team_founded,
       s.league_id, s.team_id, s.overall_league_position, s.season
FROM u_teams t LEFT JOIN u_standings s
  ON s.provider = t.provider AND s.run_id = t.run_id AND s.team_id = t.team_id
