SELECT team_id, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, count(DISTINCT run_id) AS runs,
       count(*) AS rows, max(run_id) AS last_run
FROM api2_teams GROUP BY team_id
