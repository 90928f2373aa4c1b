WITH u_teams AS (
    SELECT 'api2' AS provider, run_id, team_id, team_name, team_country, team_founded, loaded_at FROM api2_teams
    UNION ALL
    SELECT 'api1', run_id, CAST(team_id AS VARCHAR), team_name, NULL, NULL, loaded_at FROM api1_standings),
keys AS (SELECT team_id, CAST(count(DISTINCT provider) AS INTEGER) AS providers FROM u_teams
         WHERE team_id IS NOT NULL GROUP BY team_id),
pick_team_name AS (
    SELECT team_id, team_name FROM (
        SELECT team_id, team_name, row_number() OVER (
            PARTITION BY team_id
            ORDER BY CASE provider WHEN 'api2' THEN 0 WHEN 'api1' THEN 1 ELSE 2 END, loaded_at DESC, team_name DESC) AS rn
        FROM u_teams WHERE team_id IS NOT NULL AND team_name IS NOT NULL)
    WHERE rn = 1),
pick_team_country AS (
    SELECT team_id, team_country FROM (
        SELECT team_id, team_country, row_number() OVER (
            PARTITION BY team_id
            ORDER BY CASE provider WHEN 'api2' THEN 0 WHEN 'api1' THEN 1 ELSE 2 END, loaded_at DESC, team_country DESC) AS rn
        FROM u_teams WHERE team_id IS NOT NULL AND team_country IS NOT NULL)
    WHERE rn = 1),
pick_team_founded AS (
    SELECT team_id, team_founded FROM (
        SELECT team_id, team_founded, row_number() OVER (
            PARTITION BY team_id
            ORDER BY CASE provider WHEN 'api2' THEN 0 WHEN 'api1' THEN 1 ELSE 2 END, loaded_at DESC, team_founded DESC) AS rn
        FROM u_teams WHERE team_id IS NOT NULL AND team_founded IS NOT NULL)
    WHERE rn = 1)
SELECT k.team_id, n.team_name, c.team_country, f.team_founded, k.providers
FROM keys k
LEFT JOIN pick_team_name n ON n.team_id = k.team_id
LEFT JOIN pick_team_country c ON c.team_id = k.team_id
LEFT JOIN pick_team_founded f ON f.team_id = k.team_id
