-- Each message with a time, once per row of its user, with the start of its five-minute window.
SELECT received_at, "timestamp", id, antenna_id, bytes, app, email, quota,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start
FROM parsed_messages
JOIN user_metadata USING (id)
WHERE "timestamp" IS NOT NULL
