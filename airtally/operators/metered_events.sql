-- The lake's events that have a time, with null bytes as 0.
SELECT "timestamp", id, antenna_id, coalesce(bytes, 0) AS bytes, app,
       date_trunc('hour', "timestamp") AS hour_start, "timestamp"::DATE AS usage_date
FROM utc_events
WHERE "timestamp" IS NOT NULL
