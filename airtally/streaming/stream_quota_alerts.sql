-- The user hours of the messages that end up over quota.
SELECT id, date_trunc('hour', "timestamp") AS hour_start, sum(coalesce(bytes, 0))::BIGINT AS usage, quota
FROM parsed_messages JOIN largest_quotas USING (id)
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
HAVING usage > quota
