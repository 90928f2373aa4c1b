WITH resp AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody
    FROM (SELECT DISTINCT ON (response_id) * FROM feed_responses)), finals AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, fetched_at DESC, response_id DESC) AS rn
        FROM resp)
    WHERE rn = 1),
f AS (SELECT * FROM finals WHERE provider = 'api2'),
objs AS (
    SELECT response_id, count(*) FILTER (WHERE json_type(e) = 'OBJECT') AS objects
    FROM (SELECT response_id, unnest(CAST(json(jbody) AS JSON[])) AS e FROM f
          WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(jbody) = 'ARRAY')
    GROUP BY response_id),
per AS (
    SELECT f.run_id, f.feed AS entity, count(*) AS requests,
           count(*) FILTER (WHERE f.status IS NULL OR f.status <> 200) AS failed,
           count(*) FILTER (WHERE f.status = 200 AND (f.body IS NULL OR NOT json_valid(f.body)
                                                    OR json_type(f.jbody) <> 'ARRAY')) AS not_array,
           coalesce(sum(o.objects), 0) AS elements
    FROM f LEFT JOIN objs o ON o.response_id = f.response_id
    GROUP BY f.run_id, f.feed)
SELECT run_id, entity, requests, failed, not_array, elements, failed = 0 AND not_array = 0 AS publishable FROM per
