-- Each distinct event that has a time and an id.
SELECT DISTINCT "timestamp", id, antenna_id, bytes, app
FROM parsed_messages
WHERE "timestamp" IS NOT NULL AND id IS NOT NULL
