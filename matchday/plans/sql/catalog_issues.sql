WITH g AS (
    SELECT provider, league_id, count(*) AS rows,
           bool_or(provider = 'api1' AND country_name IS NULL) AS no_country,
           bool_or(season IS NULL) AS no_season,
           bool_or(regexp_matches(league_name, '^\s|\s$')) AS untrimmed
    FROM league_catalog GROUP BY provider, league_id),
v AS (SELECT provider, league_id, count(*) AS variants FROM (SELECT DISTINCT * FROM league_catalog) GROUP BY ALL)
SELECT provider, league_id, 'repeated' AS issue, rows FROM g WHERE rows > 1
UNION ALL SELECT g.provider, g.league_id, 'conflicting', rows FROM g JOIN v USING (provider, league_id) WHERE variants > 1
UNION ALL SELECT provider, league_id, 'no_country', rows FROM g WHERE no_country
UNION ALL SELECT provider, league_id, 'no_season', rows FROM g WHERE no_season
UNION ALL SELECT provider, league_id, 'untrimmed_name', rows FROM g WHERE untrimmed
