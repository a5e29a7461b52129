-- Daily and monthly totals per antenna, user and app, with their active and busiest hours.
WITH counted AS (
    SELECT *, date_trunc('hour', "timestamp") AS hour_start
    FROM utc_events SEMI JOIN user_metadata USING (id)
    WHERE "timestamp" IS NOT NULL
), hours AS (
    SELECT hour_start, antenna_id AS id, sum(bytes) AS bytes, 'antenna_bytes_total' AS type
    FROM counted GROUP BY hour_start, antenna_id
    UNION ALL
    SELECT hour_start, id, sum(bytes), 'user_bytes_total' FROM counted GROUP BY hour_start, id
    UNION ALL
    SELECT hour_start, app, sum(bytes), 'app_bytes_total' FROM counted GROUP BY hour_start, app
)
SELECT grain, date_trunc(grain, hour_start)::TIMESTAMP AS "timestamp", id, sum(bytes)::BIGINT AS value, type,
       count(*) AS active_hours, max(bytes)::BIGINT AS peak_hour_value
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM hours)
GROUP BY ALL
