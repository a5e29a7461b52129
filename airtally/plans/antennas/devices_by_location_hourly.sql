-- Device count statistics per location and hour.
SELECT location, date_trunc('hour', "timestamp") AS date,
       avg(value) AS avg_devices_count, max(value) AS max_devices_count, min(value) AS min_devices_count
FROM utc_readings JOIN antenna_metadata USING (id)
WHERE metric = 'devices_count' AND "timestamp" IS NOT NULL
GROUP BY ALL
