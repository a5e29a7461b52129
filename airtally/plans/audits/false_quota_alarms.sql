WITH reported AS (
    SELECT id, hour_start, email, quota, sum(bytes)::BIGINT AS reported_usage
    FROM matched_events
    GROUP BY ALL
), counted_once AS (
    SELECT id, hour_start, sum(bytes)::BIGINT AS true_usage
    FROM (SELECT DISTINCT * FROM metered_events)
    GROUP BY ALL
)
SELECT id, hour_start, email, quota, reported_usage, true_usage,
       CASE WHEN usage <= quota THEN 'repeated_user' ELSE 'repeated_events' END AS cause
FROM reported
JOIN counted_once USING (id, hour_start)
JOIN hourly_usage USING (id, hour_start)
WHERE reported_usage > quota AND true_usage <= quota
