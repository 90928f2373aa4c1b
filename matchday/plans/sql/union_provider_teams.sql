WITH u_teams AS (
    SELECT 'api2' AS provider, run_id, team_id, team_name, team_country, team_founded, loaded_at FROM api2_teams
    UNION ALL
    SELECT 'api1', run_id, CAST(team_id AS VARCHAR), team_name, NULL, NULL, loaded_at FROM api1_standings)
SELECT provider, run_id, team_id, team_name, team_country, team_founded FROM u_teams
