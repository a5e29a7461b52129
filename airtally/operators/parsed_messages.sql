-- Every device message with its payload as JSON, if that is an object, and the five event fields.
SELECT * EXCLUDE (drifting) FROM parsed_records WHERE NOT drifting
