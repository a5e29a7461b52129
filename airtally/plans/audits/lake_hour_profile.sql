-- Counts of events and faults for all hours of the dates with events, and for events without a time.
WITH hours AS (
    SELECT DISTINCT day_start + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT "timestamp"::DATE::TIMESTAMP AS day_start FROM utc_events)
), found AS (
    SELECT *, true AS is_event FROM utc_events
)
SELECT hour_start, count(is_event) AS events,
       events - count(DISTINCT ("timestamp", id, antenna_id, bytes, app)) FILTER (is_event) AS repeats,
       count(DISTINCT id) AS users,
       count(is_event) - count(id) AS null_ids, count(is_event) - count(antenna_id) AS null_antennas,
       count(is_event) - count(app) AS null_apps, count(is_event) - count(bytes) AS null_bytes,
       count(*) FILTER (bytes < 0) AS negative_bytes
FROM hours LEFT JOIN found ON date_trunc('hour', "timestamp") IS NOT DISTINCT FROM hour_start
GROUP BY hour_start
