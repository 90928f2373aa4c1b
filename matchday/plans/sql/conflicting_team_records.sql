SELECT team_id, count(DISTINCT (team_name, team_country, team_founded)) AS versions,
       list_sort(list(DISTINCT team_name)) AS names, count(*) AS rows
FROM api2_teams GROUP BY team_id
HAVING count(DISTINCT (team_name, team_country, team_founded)) > 1
