-- Each user's runs of events with pauses of at most thirty minutes.
WITH marked AS (
    SELECT *, coalesce("timestamp" > lag("timestamp") OVER in_time + INTERVAL 30 MINUTE, true) AS opens
    FROM metered_events
    WHERE id IS NOT NULL
    WINDOW in_time AS (PARTITION BY id ORDER BY "timestamp")
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY "timestamp") AS session_no FROM marked
)
SELECT id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS events,
       sum(bytes)::BIGINT AS total_bytes, count(DISTINCT antenna_id) AS antennas, count(DISTINCT app) AS apps
FROM numbered
GROUP BY id, session_no
