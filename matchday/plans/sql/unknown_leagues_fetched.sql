WITH resp AS (SELECT DISTINCT ON (response_id) * FROM feed_responses),
fetched AS (
    SELECT provider, league_id, count(*) AS attempts, count(DISTINCT run_id) AS runs
    FROM resp WHERE league_id IS NOT NULL GROUP BY provider, league_id)
SELECT f.provider, f.league_id, f.attempts, f.runs,
       EXISTS (SELECT 1 FROM league_catalog c WHERE c.provider = f.provider AND c.league_id = f.league_id) AS in_catalog
FROM fetched f
WHERE NOT EXISTS (SELECT 1 FROM league_catalog c WHERE c.provider = f.provider AND c.league_id = f.league_id AND c.enabled)
