WITH merged AS (
    SELECT league_id, season, team_id, rank, team_name, points, goals_diff, run_id, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, season, team_id
            ORDER BY loaded_at DESC, run_id DESC, rank ASC NULLS LAST, points DESC NULLS LAST,
                     goals_diff DESC NULLS LAST, team_name DESC NULLS LAST) AS rn
        FROM api1_standings WHERE team_id IS NOT NULL)
    WHERE rn = 1)
SELECT * FROM merged
