-- The runs of offsets missing between neighbouring records of a partition.
SELECT partition_no, lag(offset_no) OVER in_order + 1 AS first_missing, offset_no - 1 AS last_missing,
       offset_no - first_missing AS missing,
       make_timestamp(epoch_us(lag(received_at) OVER in_order)) AS received_before,
       make_timestamp(epoch_us(received_at)) AS received_after
FROM device_messages
WINDOW in_order AS (PARTITION BY partition_no ORDER BY offset_no)
QUALIFY missing > 0
