-- Traffic per antenna and closed fifteen-minute window, of which one starts every five minutes.
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, "timestamp") - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM parsed_messages
    WHERE "timestamp" IS NOT NULL AND antenna_id IS NOT NULL
)
SELECT antenna_id, window_start, count(*) AS events, sum(coalesce(bytes, 0))::BIGINT AS total_bytes,
       total_bytes / 900 AS bytes_per_second
FROM windowed
WHERE window_start + INTERVAL 15 MINUTE <= (SELECT max("timestamp") FROM windowed) - INTERVAL 1 MINUTE
GROUP BY antenna_id, window_start
