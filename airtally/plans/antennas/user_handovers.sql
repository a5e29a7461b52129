-- Successive events of a user on different antennas, at most thirty minutes apart.
SELECT id, lag(antenna_id) OVER in_time AS source, antenna_id AS target,
       (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER in_time)) / 1e6 AS gap_seconds
FROM metered_events
WHERE id IS NOT NULL AND antenna_id IS NOT NULL
WINDOW in_time AS (PARTITION BY id ORDER BY "timestamp", antenna_id)
QUALIFY source <> target AND gap_seconds <= 1800
