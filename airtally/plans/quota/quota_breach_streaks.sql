-- Runs of two or more consecutive over-quota hours.
WITH breaches AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY id ORDER BY hour_start)) AS streak
    FROM hourly_usage JOIN largest_quotas USING (id)
    WHERE usage > quota
)
SELECT id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hours, quota,
       sum(usage)::BIGINT AS usage, (sum(usage) - count(*) * quota)::BIGINT AS excess_bytes
FROM breaches
GROUP BY id, quota, streak
HAVING count(*) >= 2
