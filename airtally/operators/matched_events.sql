-- Each lake event with a time, once per row of its user, with the start of its hour.
SELECT *, date_trunc('hour', "timestamp") AS hour_start
FROM utc_events
JOIN user_metadata USING (id)
WHERE "timestamp" IS NOT NULL
