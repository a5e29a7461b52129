-- The users with at least a thousandth of a date's positive bytes.
WITH by_user AS (
    SELECT usage_date, id, sum(bytes) AS bytes FROM metered_events WHERE id IS NOT NULL AND bytes > 0 GROUP BY ALL
)
SELECT usage_date, id, bytes::BIGINT AS estimated_bytes,
       (sum(bytes) OVER (PARTITION BY usage_date))::BIGINT AS day_bytes
FROM by_user
QUALIFY bytes * 1000 >= day_bytes
