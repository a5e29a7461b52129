WITH seen AS (
    SELECT antenna_id AS antenna FROM usage_events
    UNION SELECT id FROM antenna_readings
    UNION SELECT id FROM antenna_metadata
), measured AS (
    SELECT antenna AS antenna_id,
           (SELECT count(*) FROM antenna_metadata WHERE id = antenna) AS registry_rows,
           (SELECT count(DISTINCT location) FROM antenna_metadata WHERE id = antenna) AS locations,
           (SELECT count(*) FROM usage_events e WHERE e.antenna_id = antenna) AS events,
           (SELECT coalesce(sum(bytes), 0)::BIGINT FROM usage_events e WHERE e.antenna_id = antenna) AS total_bytes,
           (SELECT count(*) FROM antenna_readings WHERE id = antenna) AS readings
    FROM seen
    WHERE antenna IS NOT NULL
)
SELECT antenna_id,
       CASE WHEN registry_rows = 0 THEN 'unregistered' WHEN locations = 0 THEN 'no_location'
            WHEN locations > 1 THEN 'several_locations' WHEN registry_rows > 1 THEN 'repeated'
            ELSE 'unused' END AS problem,
       registry_rows, locations, events, total_bytes, readings
FROM measured
WHERE NOT (registry_rows = 1 AND locations = 1 AND events + readings > 0)
