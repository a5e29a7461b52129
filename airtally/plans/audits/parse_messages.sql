-- Every message as a typed event.
SELECT partition_no, offset_no, "timestamp", id, antenna_id, bytes, app FROM parsed_messages
