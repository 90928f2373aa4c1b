SELECT league_id, team_id, overall_league_position, run_id, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY league_id, team_id
                                 ORDER BY loaded_at DESC, run_id DESC, overall_league_position ASC) AS rn
    FROM api2_standings WHERE loaded_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00')
WHERE rn = 1
