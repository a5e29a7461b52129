-- The raw events filed under the two hours around the turn of the month.
SELECT "timestamp", id, antenna_id, bytes, app, year, month, day, hour
FROM utc_events
WHERE year = 2024 AND (month = 2 AND day = 29 AND hour = 23 OR month = 3 AND day = 1 AND hour = 0)
