WITH resp AS (SELECT DISTINCT ON (response_id) * FROM feed_responses), finals AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, fetched_at DESC, response_id DESC) AS rn
        FROM resp)
    WHERE rn = 1),
agg AS (SELECT request_id, count(*) AS attempts, min(fetched_at) AS first_fetched_at FROM resp GROUP BY request_id)
SELECT f.request_id, f.run_id, f.provider, f.feed, f.response_id AS final_response_id, f.status AS final_status,
       a.attempts, a.first_fetched_at, f.fetched_at AS final_fetched_at, coalesce(f.status = 200, false) AS succeeded
FROM finals f JOIN agg a ON a.request_id = f.request_id
