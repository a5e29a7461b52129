-- Closed five-minute app totals over four deliveries, without the events whose window had closed before.
WITH delivered AS (
    SELECT *, window_start + INTERVAL 5 MINUTE AS window_end,
           (received_at >= TIMESTAMP '2024-03-05 03:00:00')::INT
           + (received_at >= TIMESTAMP '2024-03-05 06:00:00')::INT
           + (received_at >= TIMESTAMP '2024-03-05 09:00:00')::INT AS delivery
    FROM matched_messages
), limits AS (
    SELECT *, max("timestamp") OVER earlier - INTERVAL 1 MINUTE AS met_limit,
           max("timestamp") OVER () - INTERVAL 1 MINUTE AS last_limit
    FROM delivered
    WINDOW earlier AS (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT window_start AS "timestamp", app AS id, sum(bytes)::BIGINT AS value, 'app_bytes_total' AS type
FROM limits
WHERE window_end <= last_limit AND (met_limit IS NULL OR window_end > met_limit)
GROUP BY window_start, app
