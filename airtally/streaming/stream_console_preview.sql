-- The totals of the newest closed window.
SELECT * FROM stream_usage_job QUALIFY "timestamp" = max("timestamp") OVER ()
