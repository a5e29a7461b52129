-- Bytes per hour and antenna, app and user email.
SELECT hour_start AS "timestamp", antenna_id AS id, sum(bytes)::BIGINT AS value, 'antenna_bytes_total' AS type
FROM matched_events GROUP BY hour_start, antenna_id
UNION ALL
SELECT hour_start, app, sum(bytes)::BIGINT, 'app_bytes_total' FROM matched_events GROUP BY hour_start, app
UNION ALL
SELECT hour_start, email, sum(bytes)::BIGINT, 'email_total_bytes'
FROM matched_events GROUP BY hour_start, id, email
