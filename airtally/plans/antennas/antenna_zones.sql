-- Each antenna with the smallest one that it reaches over links of three or more users.
WITH RECURSIVE links AS (
    SELECT source, target
    FROM (SELECT id, source, target FROM user_handovers UNION SELECT id, target, source FROM user_handovers)
    GROUP BY ALL
    HAVING count(*) >= 3
), reach AS (
    SELECT antenna_id, antenna_id AS reached FROM metered_events WHERE id IS NOT NULL AND antenna_id IS NOT NULL
    UNION
    SELECT antenna_id, target FROM reach JOIN links ON reached = source
)
SELECT antenna_id, min(reached) AS zone_id, count(*) AS zone_size FROM reach GROUP BY antenna_id
