-- Each over-quota hour with its largest app.
WITH by_app AS (
    SELECT id, hour_start, app, sum(bytes)::BIGINT AS app_bytes FROM metered_events GROUP BY ALL
)
SELECT id, hour_start, usage, quota, app AS top_app, app_bytes AS top_app_bytes,
       count(*) OVER (PARTITION BY id, hour_start) AS apps, usage - app_bytes <= quota AS decisive
FROM by_app JOIN hourly_usage USING (id, hour_start) JOIN largest_quotas USING (id)
WHERE usage > quota
QUALIFY row_number() OVER (PARTITION BY id, hour_start ORDER BY app_bytes DESC, app NULLS LAST) = 1
