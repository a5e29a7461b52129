WITH windowed AS (
    SELECT * REPLACE (time_bucket(INTERVAL 5 MINUTE, "timestamp") AS "timestamp") FROM matched_events
)
SELECT "timestamp", antenna_id AS id, sum(bytes)::BIGINT AS value, 'antenna_bytes_total' AS type
FROM windowed GROUP BY 1, 2
UNION ALL
SELECT "timestamp", id, sum(bytes)::BIGINT, 'user_bytes_total' FROM windowed GROUP BY 1, 2
UNION ALL
SELECT "timestamp", app, sum(bytes)::BIGINT, 'app_bytes_total' FROM windowed GROUP BY 1, 2
