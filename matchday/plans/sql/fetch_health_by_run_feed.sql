WITH resp AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody
    FROM (SELECT DISTINCT ON (response_id) * FROM feed_responses)), finals AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, fetched_at DESC, response_id DESC) AS rn
        FROM resp)
    WHERE rn = 1),
per_attempt AS (
    SELECT run_id, provider, feed, count(*) AS attempts, sum(elapsed_ms) AS elapsed_ms,
           max(elapsed_ms) AS max_elapsed_ms
    FROM resp GROUP BY run_id, provider, feed),
per_request AS (
    SELECT f.run_id, f.provider, f.feed, count(*) AS requests,
           count(*) FILTER (WHERE a.n > 1) AS retried,
           count(*) FILTER (WHERE f.status IS NULL OR f.status <> 200) AS failed,
           count(*) FILTER (WHERE f.status = 200 AND f.body IS NOT NULL AND json_valid(f.body) AND (
               (json_type(f.jbody) = 'ARRAY' AND json_array_length(f.jbody) = 0)
               OR (json_type(f.jbody) = 'OBJECT' AND json_type(f.jbody, '$.response') = 'ARRAY'
                   AND json_array_length(f.jbody, '$.response') = 0))) AS empty
    FROM finals f JOIN (SELECT request_id, count(*) AS n FROM resp GROUP BY request_id) a ON a.request_id = f.request_id
    GROUP BY f.run_id, f.provider, f.feed)
SELECT r.run_id, r.provider, r.feed, r.requests, a.attempts, r.retried, r.failed, r.empty, a.elapsed_ms, a.max_elapsed_ms
FROM per_request r JOIN per_attempt a ON a.run_id = r.run_id AND a.provider = r.provider AND a.feed = r.feed
