-- The four reports of three hours, from the messages received before 08:30 and from all of them.
WITH counted AS (
    SELECT *, date_trunc('hour', "timestamp") AS hour_start
    FROM (SELECT *, unnest([1, 2]) AS delivery FROM matched_messages)
    WHERE (delivery = 2 OR received_at < TIMESTAMP '2024-03-05 08:30:00')
      AND "timestamp" >= TIMESTAMP '2024-03-05 07:00:00' AND "timestamp" < TIMESTAMP '2024-03-05 10:00:00'
)
SELECT delivery, hour_start AS "timestamp", antenna_id AS id, sum(bytes)::BIGINT AS value,
       'antenna_bytes_total' AS type, NULL::BIGINT AS quota
FROM counted GROUP BY delivery, hour_start, antenna_id
UNION ALL
SELECT delivery, hour_start, app, sum(bytes)::BIGINT, 'app_bytes_total', NULL
FROM counted GROUP BY delivery, hour_start, app
UNION ALL
SELECT delivery, hour_start, email, sum(bytes)::BIGINT, 'email_total_bytes', NULL
FROM counted GROUP BY delivery, hour_start, id, email
UNION ALL
SELECT delivery, hour_start, email, sum(bytes)::BIGINT, 'user_quota_limit', quota
FROM counted GROUP BY delivery, hour_start, id, email, quota HAVING sum(bytes) > quota
