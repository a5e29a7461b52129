-- The messages without a usable time or id, with the reason.
SELECT partition_no, offset_no, received_at,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN payload IS NULL THEN 'not_object'
            WHEN "timestamp" IS NULL THEN 'no_timestamp'
            ELSE 'no_id' END AS reason,
       octet_length(value) AS payload_size
FROM parsed_messages
WHERE "timestamp" IS NULL OR id IS NULL
