WITH resp AS (SELECT DISTINCT ON (response_id) * FROM feed_responses)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, provider, count(*) AS attempts,
       count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failures,
       sum(coalesce(length(body), 0)) AS chars
FROM resp GROUP BY ALL
