WITH staged AS (
    SELECT team_id, team_name, team_country, team_founded, run_id AS source_run, loaded_at AS updated_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY loaded_at DESC, run_id DESC, team_name DESC,
                                     team_country DESC, team_founded DESC) AS rn
        FROM api2_teams)
    WHERE rn = 1)
SELECT * FROM staged
UNION ALL
SELECT team_id, team_name, team_country, team_founded, source_run, updated_at FROM team_master m
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.team_id = m.team_id)
