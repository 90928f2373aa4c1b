WITH pairs AS (SELECT DISTINCT league_id, run_id, team_id, overall_league_position FROM api2_standings),
runs AS (
    SELECT league_id, run_id, lag(run_id) OVER (PARTITION BY league_id ORDER BY run_id) AS prev_run_id
    FROM (SELECT DISTINCT league_id, run_id FROM pairs))
SELECT r.league_id, r.run_id, r.prev_run_id, 'added' AS change, p.team_id, p.overall_league_position
FROM runs r JOIN pairs p ON p.league_id = r.league_id AND p.run_id = r.run_id
WHERE r.prev_run_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM pairs o WHERE o.league_id = r.league_id AND o.run_id = r.prev_run_id
      AND o.team_id = p.team_id AND o.overall_league_position = p.overall_league_position)
UNION ALL
SELECT r.league_id, r.run_id, r.prev_run_id, 'removed', p.team_id, p.overall_league_position
FROM runs r JOIN pairs p ON p.league_id = r.league_id AND p.run_id = r.prev_run_id
WHERE NOT EXISTS (
    SELECT 1 FROM pairs o WHERE o.league_id = r.league_id AND o.run_id = r.run_id
      AND o.team_id = p.team_id AND o.overall_league_position = p.overall_league_position)
