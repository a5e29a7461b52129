-- Bytes per closed five-minute window and antenna, user and app.
WITH closed AS (
    SELECT * FROM matched_messages
    QUALIFY window_start + INTERVAL 5 MINUTE <= max("timestamp") OVER () - INTERVAL 1 MINUTE
)
SELECT window_start AS "timestamp", antenna_id AS id, sum(bytes)::BIGINT AS value, 'antenna_bytes_total' AS type
FROM closed GROUP BY window_start, antenna_id
UNION ALL
SELECT window_start, id, sum(bytes)::BIGINT, 'user_bytes_total' FROM closed GROUP BY window_start, id
UNION ALL
SELECT window_start, app, sum(bytes)::BIGINT, 'app_bytes_total' FROM closed GROUP BY window_start, app
