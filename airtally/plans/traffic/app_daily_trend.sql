-- The daily league table of apps under their cleaned names.
WITH cleaned AS (
    SELECT *, translate(trim(app, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name
    FROM metered_events
), days AS (
    SELECT usage_date, coalesce(nullif(name, ''), 'UNKNOWN') AS app,
           sum(bytes)::BIGINT AS total_bytes, count(DISTINCT id) AS users
    FROM cleaned
    GROUP BY ALL
)
SELECT today.*,
       today.total_bytes / nullif(sum(today.total_bytes) OVER (PARTITION BY today.usage_date), 0) AS share,
       (rank() OVER (PARTITION BY today.usage_date ORDER BY today.total_bytes DESC))::INT AS place,
       today.total_bytes - yesterday.total_bytes AS change_bytes
FROM days today
LEFT JOIN days yesterday ON yesterday.app = today.app AND yesterday.usage_date = today.usage_date - 1
