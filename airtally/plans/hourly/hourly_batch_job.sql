-- The four reports of the lake hour 2024-02-29 19:00.
WITH counted AS (
    SELECT * FROM matched_events WHERE year = 2024 AND month = 2 AND day = 29 AND hour = 19
)
SELECT hour_start AS "timestamp", antenna_id AS id, sum(bytes)::BIGINT AS value,
       'antenna_bytes_total' AS type, NULL::BIGINT AS quota
FROM counted GROUP BY hour_start, antenna_id
UNION ALL
SELECT hour_start, app, sum(bytes)::BIGINT, 'app_bytes_total', NULL FROM counted GROUP BY hour_start, app
UNION ALL
SELECT hour_start, email, sum(bytes)::BIGINT, 'email_total_bytes', NULL FROM counted GROUP BY hour_start, id, email
UNION ALL
SELECT hour_start, email, sum(bytes)::BIGINT, 'user_quota_limit', quota
FROM counted GROUP BY hour_start, id, email, quota HAVING sum(bytes) > quota
