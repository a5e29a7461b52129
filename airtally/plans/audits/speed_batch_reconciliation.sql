-- Bytes per hour and antenna, split by what the live layer made of them.
WITH judged AS (
    SELECT *, window_start + INTERVAL 6 MINUTE AS closes_at,
           CASE WHEN closes_at <= max("timestamp") OVER earlier THEN 'late'
                WHEN closes_at <= max("timestamp") OVER () THEN 'live'
                ELSE 'open' END AS fate
    FROM matched_messages
    WINDOW earlier AS (
        ORDER BY date_trunc('minute', received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT date_trunc('hour', "timestamp") AS hour_start, antenna_id,
       coalesce(sum(bytes), 0)::BIGINT AS batch_bytes,
       coalesce(sum(bytes) FILTER (fate = 'live'), 0)::BIGINT AS live_bytes,
       coalesce(sum(bytes) FILTER (fate = 'late'), 0)::BIGINT AS late_bytes,
       coalesce(sum(bytes) FILTER (fate = 'open'), 0)::BIGINT AS open_bytes,
       count(*) FILTER (fate = 'late') AS late_events
FROM judged
GROUP BY ALL
