-- Device count statistics per location and closed five-minute window.
WITH closed AS (
    SELECT location, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start, value
    FROM utc_readings JOIN antenna_metadata USING (id)
    WHERE metric = 'devices_count'
    QUALIFY window_start + INTERVAL 5 MINUTE <= max("timestamp") OVER () - INTERVAL 1 MINUTE
)
SELECT location, window_start AS date,
       avg(value) AS avg_devices_count, max(value) AS max_devices_count, min(value) AS min_devices_count
FROM closed
GROUP BY ALL
