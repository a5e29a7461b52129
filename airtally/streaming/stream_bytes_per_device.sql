-- Bytes per connected device, per antenna and quarter hour that both streams have passed.
WITH traffic AS (
    SELECT antenna_id, time_bucket(INTERVAL 15 MINUTE, "timestamp") AS window_start,
           sum(coalesce(bytes, 0))::BIGINT AS total_bytes, max("timestamp") AS latest
    FROM parsed_messages
    WHERE "timestamp" IS NOT NULL AND antenna_id IS NOT NULL
    GROUP BY ALL
), devices AS (
    SELECT id AS antenna_id, time_bucket(INTERVAL 15 MINUTE, "timestamp") AS window_start,
           avg(value) AS avg_devices, max("timestamp") AS latest
    FROM utc_readings
    WHERE "timestamp" IS NOT NULL AND id IS NOT NULL AND metric = 'devices_count' AND value >= 0
    GROUP BY ALL
)
SELECT antenna_id, window_start, total_bytes, avg_devices,
       total_bytes / nullif(avg_devices, 0) AS bytes_per_device
FROM traffic JOIN devices USING (antenna_id, window_start)
WHERE window_start + INTERVAL 15 MINUTE
      <= least((SELECT max(latest) FROM traffic), (SELECT max(latest) FROM devices)) - INTERVAL 1 MINUTE
