-- Each user's highest sixty-minute usage of a date, where it is above the quota.
WITH rolling AS (
    SELECT id, usage_date, quota, (sum(bytes) OVER past_hour)::BIGINT AS peak_usage, "timestamp" AS peak_at
    FROM metered_events JOIN largest_quotas USING (id)
    WINDOW past_hour AS (
        PARTITION BY id ORDER BY epoch_us("timestamp") RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
    )
)
SELECT * FROM rolling
WHERE peak_usage > quota
QUALIFY row_number() OVER (PARTITION BY id, usage_date ORDER BY peak_usage DESC, peak_at) = 1
