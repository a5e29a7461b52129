-- The lake's events, with times as plain UTC timestamps.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp")
FROM usage_events
