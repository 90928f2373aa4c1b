WITH d AS (SELECT DISTINCT * FROM api1_standings),
ranked AS (
    SELECT r.*, 1 + (
        SELECT count(*) FROM d o
        WHERE o.run_id = r.run_id AND o.league_id = r.league_id AND o.season = r.season
          AND ((o.points IS NOT NULL AND (r.points IS NULL OR o.points > r.points))
               OR (o.points IS NOT DISTINCT FROM r.points
                   AND o.goals_diff IS NOT NULL AND (r.goals_diff IS NULL OR o.goals_diff > r.goals_diff)))
    ) AS computed_rank
    FROM d r)
SELECT run_id, league_id, season, team_id, rank, computed_rank, points, goals_diff
FROM ranked WHERE rank IS NULL OR rank <> computed_rank
