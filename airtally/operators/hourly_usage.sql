-- Each user's bytes per hour with events.
SELECT id, hour_start, sum(bytes)::BIGINT AS usage
FROM metered_events
WHERE id IS NOT NULL
GROUP BY ALL
