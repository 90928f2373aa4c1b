WITH enabled AS (SELECT DISTINCT provider, league_id, league_name, country_name FROM league_catalog WHERE enabled)
SELECT DISTINCT * FROM (
    SELECT provider, 'teams' AS feed, league_id, CAST(NULL AS VARCHAR) AS league_name, CAST(NULL AS VARCHAR) AS country,
           '/?action=get_teams&league_id=' || league_id AS url
    FROM enabled WHERE provider = 'api2'
    UNION ALL
    SELECT provider, 'standings', league_id, NULL, NULL, '/?action=get_standings&league_id=' || league_id
    FROM enabled WHERE provider = 'api2'
    UNION ALL
    SELECT provider, 'league_search', NULL, league_name, country_name,
           '/leagues?name=' || url_encode(league_name) || '&country=' || url_encode(lower(country_name))
    FROM enabled WHERE provider = 'api1' AND country_name IS NOT NULL)
