-- Each user's 95th percentile of hourly usage, and the smallest stored quota that covers it.
WITH needs AS (
    SELECT id, quota, count(usage) AS active_hours,
           list(usage ORDER BY usage)[(95 * count(usage) + 99) // 100] AS p95_usage
    FROM largest_quotas LEFT JOIN hourly_usage USING (id)
    GROUP BY id, quota
)
SELECT *, (SELECT min(plans.quota) FROM user_metadata plans WHERE plans.quota >= p95_usage) AS suggested_quota
FROM needs
