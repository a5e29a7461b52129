-- Every message as an event; cold if it is from an earlier day and came before the upkeep.
SELECT CASE WHEN "timestamp" < TIMESTAMP '2024-03-05' AND received_at < TIMESTAMP '2024-03-05 08:30:00'
            THEN 'cold' ELSE 'data' END AS folder,
       "timestamp", id, antenna_id, bytes, app,
       year("timestamp")::INT AS year, month("timestamp")::INT AS month,
       day("timestamp")::INT AS day, hour("timestamp")::INT AS hour
FROM parsed_messages
