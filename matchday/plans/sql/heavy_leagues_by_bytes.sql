WITH resp AS (SELECT DISTINCT ON (response_id) * FROM feed_responses),
per AS (
    SELECT provider, league_id, sum(coalesce(length(body), 0)) AS chars, count(*) AS attempts
    FROM resp WHERE league_id IS NOT NULL GROUP BY provider, league_id),
tot AS (SELECT sum(chars) AS total FROM per)
SELECT CAST(row_number() OVER (ORDER BY chars DESC, provider, league_id) AS INTEGER) AS place,
       provider, league_id, chars, attempts, CAST(chars AS DOUBLE) / (SELECT total FROM tot) AS share
FROM per ORDER BY chars DESC, provider, league_id LIMIT 10
