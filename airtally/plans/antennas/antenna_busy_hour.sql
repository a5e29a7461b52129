-- The hour with the most bytes of each antenna and date.
WITH hours AS (
    SELECT antenna_id, usage_date, hour_start AS busy_hour,
           sum(bytes)::BIGINT AS busy_bytes, count(DISTINCT id) AS busy_users
    FROM metered_events
    WHERE antenna_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(busy_bytes) OVER (PARTITION BY antenna_id, usage_date))::BIGINT AS day_bytes,
       busy_bytes / nullif(day_bytes, 0) AS busy_share
FROM hours
QUALIFY row_number() OVER (PARTITION BY antenna_id, usage_date ORDER BY busy_bytes DESC, busy_hour) = 1
