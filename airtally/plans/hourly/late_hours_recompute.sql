-- The hourly totals of lake and messages together, marked where a message lies in the hour.
WITH counted AS (
    SELECT hour_start, id, antenna_id, bytes, app, email FROM matched_events
    UNION ALL
    SELECT date_trunc('hour', "timestamp"), id, antenna_id, bytes, app, email FROM matched_messages
), totals AS (
    SELECT hour_start, antenna_id AS id, sum(bytes) AS value, 'antenna_bytes_total' AS type
    FROM counted GROUP BY hour_start, antenna_id
    UNION ALL
    SELECT hour_start, app, sum(bytes), 'app_bytes_total' FROM counted GROUP BY hour_start, app
    UNION ALL
    SELECT hour_start, email, sum(bytes), 'email_total_bytes' FROM counted GROUP BY hour_start, id, email
), touched AS (
    SELECT date_trunc('hour', "timestamp") FROM parsed_messages WHERE "timestamp" IS NOT NULL
)
SELECT hour_start AS "timestamp", id, value::BIGINT AS value, type, hour_start IN (FROM touched) AS recomputed
FROM totals
