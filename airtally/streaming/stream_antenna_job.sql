-- Bytes per closed five-minute window and antenna.
SELECT * FROM stream_usage_job WHERE type = 'antenna_bytes_total'
