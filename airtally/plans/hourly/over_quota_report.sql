-- The user hours whose bytes are above the quota.
SELECT email, sum(bytes)::BIGINT AS usage, quota, hour_start AS "timestamp"
FROM matched_events
GROUP BY hour_start, id, email, quota
HAVING sum(bytes) > quota
