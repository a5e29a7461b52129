-- Gaps of over an hour in each antenna's readings, with the traffic inside them.
WITH heard AS (
    SELECT DISTINCT id, "timestamp" FROM utc_readings WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
), silences AS (
    SELECT id AS antenna_id, "timestamp" AS silent_from,
           coalesce(lead("timestamp") OVER in_time, max("timestamp") OVER ()) AS silent_to,
           lead("timestamp") OVER in_time IS NULL AS ongoing
    FROM heard
    WINDOW in_time AS (PARTITION BY id ORDER BY "timestamp")
    QUALIFY silent_to > silent_from + INTERVAL 60 MINUTE
)
SELECT silences.*, count(bytes) AS events, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM silences
LEFT JOIN metered_events carried
    ON carried.antenna_id = silences.antenna_id AND silent_from < "timestamp" AND "timestamp" < silent_to
GROUP BY ALL
