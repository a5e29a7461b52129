-- Each event once per row of its user.
SELECT "timestamp", id, antenna_id, bytes, app, year, month, day, hour, name, email, quota
FROM utc_events JOIN user_metadata USING (id)
