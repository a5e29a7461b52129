-- The waiting user rows, with times as plain UTC timestamps.
SELECT * REPLACE (make_timestamp(epoch_us(effective_at)) AS effective_at)
FROM user_loads
