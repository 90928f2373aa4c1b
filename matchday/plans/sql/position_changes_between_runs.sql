WITH pos AS (
    SELECT league_id, team_id, run_id, min(CAST(overall_league_position AS INTEGER)) AS position
    FROM api2_standings WHERE regexp_full_match(overall_league_position, '[0-9]+') GROUP BY league_id, team_id, run_id),
runs AS (
    SELECT league_id, run_id, lag(run_id) OVER (PARTITION BY league_id ORDER BY run_id) AS prev_run_id
    FROM (SELECT DISTINCT league_id, run_id FROM pos))
SELECT p.league_id, p.team_id, p.run_id, r.prev_run_id, p.position, q.position AS prev_position,
       q.position - p.position AS change
FROM pos p
JOIN runs r ON r.league_id = p.league_id AND r.run_id = p.run_id
JOIN pos q ON q.league_id = p.league_id AND q.team_id = p.team_id AND q.run_id = r.prev_run_id
