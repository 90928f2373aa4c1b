WITH u_standings AS (
    SELECT 'api2' AS provider, run_id, league_id, team_id, overall_league_position, CAST(NULL AS BIGINT) AS season
    FROM api2_standings
    UNION ALL
    SELECT 'api1', run_id, CAST(league_id AS VARCHAR), CAST(team_id AS VARCHAR), CAST(rank AS VARCHAR), season
    FROM api1_standings)
SELECT * FROM u_standings
