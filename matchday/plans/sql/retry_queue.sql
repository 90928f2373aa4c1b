WITH resp AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody
    FROM (SELECT DISTINCT ON (response_id) * FROM feed_responses)), finals AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, fetched_at DESC, response_id DESC) AS rn
        FROM resp)
    WHERE rn = 1),
agg AS (SELECT request_id, count(*) AS attempts FROM resp GROUP BY request_id)
SELECT f.request_id, f.run_id, f.provider, f.feed, f.league_id, f.season, f.league_name, f.country, f.page,
       a.attempts, f.status AS last_status, f.error AS last_error
FROM finals f JOIN agg a ON a.request_id = f.request_id
WHERE f.status IS NULL OR f.status <> 200 OR f.body IS NULL OR NOT json_valid(f.body)
