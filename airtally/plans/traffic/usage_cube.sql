-- Traffic and distinct users for every subset of date, location and app.
WITH places AS (
    SELECT id AS antenna_id, min(location) AS location FROM antenna_metadata GROUP BY id
)
SELECT grouping(usage_date, location, app)::INT AS rolled_up, usage_date, location, app,
       count(*) AS events, sum(bytes)::BIGINT AS total_bytes, count(DISTINCT id) AS users
FROM metered_events LEFT JOIN places USING (antenna_id)
GROUP BY CUBE (usage_date, location, app)
HAVING count(*) > 0
