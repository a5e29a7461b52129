-- Hourly bytes straight from the messages: all before 09:00, and those of closed windows since.
WITH counted AS (
    SELECT *, date_trunc('hour', "timestamp") AS hour_start,
           CASE WHEN "timestamp" < TIMESTAMP '2024-03-05 09:00:00' THEN 'batch' ELSE 'live' END AS layer
    FROM matched_messages
    QUALIFY layer = 'batch' OR window_start + INTERVAL 5 MINUTE <= max("timestamp") OVER () - INTERVAL 1 MINUTE
), keyed AS (
    SELECT hour_start, layer, coalesce(bytes, 0) AS bytes, unnest([antenna_id, app, email]) AS id,
           unnest(['antenna_bytes_total', 'app_bytes_total', 'email_total_bytes']) AS type
    FROM counted
)
SELECT hour_start AS "timestamp", id, sum(bytes)::BIGINT AS value, type, layer,
       (sum(sum(bytes)) OVER (PARTITION BY type, id, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_value
FROM keyed
GROUP BY hour_start, id, type, layer
