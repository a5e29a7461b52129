-- The events and bytes that each lateness limit would lose.
WITH kept AS (
    SELECT coalesce(bytes, 0) AS bytes,
           time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end,
           max("timestamp") OVER earlier AS front
    FROM parsed_messages SEMI JOIN user_metadata USING (id)
    WHERE "timestamp" IS NOT NULL
    WINDOW earlier AS (
        ORDER BY date_trunc('minute', received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
), judged AS (
    SELECT limit_minutes, bytes, window_end <= front - to_minutes(limit_minutes) AS lost
    FROM (SELECT unnest([0, 1, 5, 15, 60, 240]) AS limit_minutes) LEFT JOIN kept ON true
)
SELECT limit_minutes, count(bytes) AS events, count(*) FILTER (lost) AS lost_events,
       coalesce(sum(bytes) FILTER (lost), 0)::BIGINT AS lost_bytes, lost_events / nullif(events, 0) AS lost_share
FROM judged
GROUP BY limit_minutes
