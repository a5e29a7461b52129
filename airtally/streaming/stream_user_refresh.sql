-- Each message joined to the user table as it was before or after the load.
SELECT partition_no, offset_no, "timestamp", id, antenna_id, bytes, app, name, email, quota
FROM parsed_messages JOIN user_metadata USING (id)
WHERE received_at < TIMESTAMP '2024-03-05 06:00:00'
UNION ALL
SELECT partition_no, offset_no, "timestamp", id, antenna_id, bytes, app, name, email, quota
FROM parsed_messages JOIN provision_users USING (id)
WHERE received_at >= TIMESTAMP '2024-03-05 06:00:00'
