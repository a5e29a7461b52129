WITH judged AS (
    SELECT *, "timestamp" > received_at + INTERVAL 5 SECOND AS ahead,
           "timestamp" < received_at - INTERVAL 1 DAY AS stale
    FROM parsed_records
    WHERE "timestamp" IS NOT NULL AND id IS NOT NULL
)
SELECT id, count(*) AS messages,
       count(*) FILTER (ahead) AS ahead_messages,
       coalesce(sum(bytes) FILTER (ahead), 0)::BIGINT AS ahead_bytes,
       max(epoch_us("timestamp") - epoch_us(received_at)) FILTER (ahead) / 1e6 AS max_ahead_seconds,
       bool_or("timestamp" > received_at + INTERVAL 1 MINUTE) AS beyond_lateness_limit,
       count(*) FILTER (stale) AS stale_messages,
       coalesce(sum(bytes) FILTER (stale), 0)::BIGINT AS stale_bytes
FROM judged
GROUP BY id
HAVING bool_or(ahead OR stale)
