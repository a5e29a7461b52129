-- Every message as an event, with the hour folder of its time.
SELECT "timestamp", id, antenna_id, bytes, app,
       year("timestamp")::INT AS year, month("timestamp")::INT AS month,
       day("timestamp")::INT AS day, hour("timestamp")::INT AS hour
FROM parsed_messages
