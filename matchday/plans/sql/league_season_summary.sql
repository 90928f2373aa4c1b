WITH merged AS (
    SELECT league_id, season, team_id, rank, team_name, points, goals_diff, run_id, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, season, team_id
            ORDER BY loaded_at DESC, run_id DESC, rank ASC NULLS LAST, points DESC NULLS LAST,
                     goals_diff DESC NULLS LAST, team_name DESC NULLS LAST) AS rn
        FROM api1_standings WHERE team_id IS NOT NULL)
    WHERE rn = 1),
leader AS (
    SELECT league_id, season, team_id FROM (
        SELECT *, row_number() OVER (PARTITION BY league_id, season
                                     ORDER BY points DESC, goals_diff DESC NULLS LAST, team_id) AS rn
        FROM merged WHERE points IS NOT NULL)
    WHERE rn = 1),
agg AS (
    SELECT league_id, season, count(*) AS teams, sum(points) AS total_points,
           CAST(avg(goals_diff) AS DOUBLE) AS avg_goals_diff
    FROM merged GROUP BY league_id, season)
SELECT a.league_id, a.season, a.teams, a.total_points, a.avg_goals_diff, l.team_id AS leader_team_id
FROM agg a LEFT JOIN leader l ON l.league_id = a.league_id AND l.season = a.season
