-- Each user's latest event, with the span and totals of all the user's events.
SELECT id, min("timestamp") OVER own AS first_seen, "timestamp" AS last_seen,
       antenna_id AS last_antenna_id, app AS last_app,
       count(*) OVER own AS events, (sum(coalesce(bytes, 0)) OVER own)::BIGINT AS total_bytes
FROM parsed_messages
WHERE "timestamp" IS NOT NULL AND id IS NOT NULL
WINDOW own AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, partition_no DESC, offset_no DESC) = 1
