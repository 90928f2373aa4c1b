WITH loads AS (SELECT DISTINCT team_id, loaded_at, team_name FROM api2_teams),
flagged AS (
    SELECT *, CASE WHEN lag(team_name) OVER w IS NOT DISTINCT FROM team_name THEN 0 ELSE 1 END AS starts
    FROM loads WINDOW w AS (PARTITION BY team_id ORDER BY loaded_at, team_name)),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY team_id ORDER BY loaded_at, team_name ROWS UNBOUNDED PRECEDING) AS version
    FROM flagged),
versions AS (
    SELECT team_id, version, any_value(team_name) AS team_name, min(loaded_at) AS valid_from, count(*) AS loads
    FROM numbered GROUP BY team_id, version)
SELECT team_id, team_name, valid_from, lead(valid_from) OVER (PARTITION BY team_id ORDER BY version) AS valid_to, loads
FROM versions
