SELECT team_id, team_founded,
       CASE WHEN regexp_full_match(team_founded, '[0-9]{4}(\.0)?') THEN CAST(substr(team_founded, 1, 4) AS INTEGER) END
           AS founded_year,
       count(*) AS rows
FROM api2_teams GROUP BY team_id, team_founded
