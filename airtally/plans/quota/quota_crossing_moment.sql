-- The first time in each user hour at which the running usage is above the quota.
WITH running AS (
    SELECT id, hour_start, quota, "timestamp",
           sum(bytes) OVER (PARTITION BY id, hour_start ORDER BY "timestamp") AS so_far,
           sum(bytes) OVER (PARTITION BY id, hour_start) AS in_all
    FROM metered_events JOIN largest_quotas USING (id)
)
SELECT id, hour_start, quota, min("timestamp") AS crossed_at,
       arg_min(so_far, "timestamp")::BIGINT AS usage_at_crossing, max(in_all)::BIGINT AS hour_usage
FROM running
WHERE so_far > quota
GROUP BY ALL
