WITH merged AS (
    SELECT league_id, season, team_id, rank, team_name, points, goals_diff, run_id, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, season, team_id
            ORDER BY loaded_at DESC, run_id DESC, rank ASC NULLS LAST, points DESC NULLS LAST,
                     goals_diff DESC NULLS LAST, team_name DESC NULLS LAST) AS rn
        FROM api1_standings WHERE team_id IS NOT NULL)
    WHERE rn = 1),
countries AS (SELECT league_id, min(country_name) AS country FROM league_catalog WHERE provider = 'api1' GROUP BY league_id),
rows_ AS (SELECT m.*, c.country FROM merged m LEFT JOIN countries c ON c.league_id = m.league_id WHERE m.season = 2025)
SELECT CASE grouping(country, league_id) WHEN 0 THEN 'league' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       country, league_id, count(*) AS teams, sum(points) AS points
FROM rows_ GROUP BY ROLLUP (country, league_id)
