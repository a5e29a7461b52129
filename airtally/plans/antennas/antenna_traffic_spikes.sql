-- The antenna hours above ten times the median of the day before.
WITH hours AS (
    SELECT antenna_id, hour_start, sum(bytes)::BIGINT AS total_bytes
    FROM metered_events
    WHERE antenna_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, quantile_disc(total_bytes, 0.5) OVER history AS baseline_bytes, count(*) OVER history AS history_hours
FROM hours
WINDOW history AS (
    PARTITION BY antenna_id ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
QUALIFY history_hours >= 6 AND baseline_bytes > 0 AND total_bytes > 10 * baseline_bytes::HUGEINT
