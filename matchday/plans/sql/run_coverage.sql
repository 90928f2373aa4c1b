WITH resp AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody
    FROM (SELECT DISTINCT ON (response_id) * FROM feed_responses)), finals AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, fetched_at DESC, response_id DESC) AS rn
        FROM resp)
    WHERE rn = 1),
leagues AS (SELECT DISTINCT league_id FROM league_catalog WHERE provider = 'api2' AND enabled),
usable AS (
    SELECT run_id, league_id, feed FROM finals
    WHERE provider = 'api2' AND status = 200 AND body IS NOT NULL AND json_valid(body)
      AND json_type(jbody) = 'ARRAY' AND league_id IN (SELECT league_id FROM leagues)),
per AS (
    SELECT run_id, league_id, bool_or(feed = 'teams') AS t, bool_or(feed = 'standings') AS s
    FROM usable GROUP BY run_id, league_id),
runs AS (SELECT DISTINCT run_id FROM feed_responses WHERE provider = 'api2')
SELECT r.run_id, (SELECT count(*) FROM leagues) AS catalog_leagues,
       count(*) FILTER (WHERE p.t) AS with_teams, count(*) FILTER (WHERE p.s) AS with_standings,
       count(*) FILTER (WHERE p.t AND p.s) AS with_both
FROM runs r LEFT JOIN per p ON p.run_id = r.run_id GROUP BY r.run_id
