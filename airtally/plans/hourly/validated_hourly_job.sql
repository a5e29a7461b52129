-- The four reports of every hour, from distinct complete events and one row per user.
WITH counted AS (
    SELECT DISTINCT "timestamp", id, antenna_id, bytes, app, email, quota,
           date_trunc('hour', "timestamp") AS hour_start
    FROM utc_events JOIN one_row_per_user USING (id)
    WHERE "timestamp" IS NOT NULL AND antenna_id IS NOT NULL AND app IS NOT NULL AND bytes >= 0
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
