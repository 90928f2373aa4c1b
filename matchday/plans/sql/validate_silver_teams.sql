SELECT run_id, team_id, team_name,
       CASE WHEN team_id IS NULL OR NOT regexp_full_match(team_id, '[1-9][0-9]*') THEN 'bad_id'
            WHEN team_name IS NULL OR trim(team_name) IN ('', 'None') THEN 'no_name'
            WHEN team_founded IS NULL OR NOT regexp_full_match(team_founded, '[0-9]{4}') THEN 'bad_founded'
       END AS reason
FROM api2_teams
