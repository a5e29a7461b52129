-- The user hours above the quota that was in force at their start.
WITH judged AS (
    SELECT used.id, hour_start, usage,
           CASE WHEN load_id IS NULL THEN stored.quota ELSE loaded.quota END AS quota, load_id
    FROM hourly_usage used
    LEFT JOIN largest_quotas stored ON stored.id = used.id
    LEFT JOIN utc_loads loaded ON loaded.id = used.id AND effective_at <= hour_start
    QUALIFY row_number() OVER (PARTITION BY used.id, hour_start ORDER BY effective_at DESC, load_id DESC) = 1
)
SELECT * FROM judged WHERE usage > quota
