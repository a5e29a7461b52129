-- The five largest users of each antenna and date.
WITH by_user AS (
    SELECT antenna_id, usage_date, id, sum(bytes)::BIGINT AS total_bytes
    FROM metered_events
    WHERE id IS NOT NULL AND antenna_id IS NOT NULL
    GROUP BY ALL
)
SELECT antenna_id, usage_date,
       (row_number() OVER (PARTITION BY antenna_id, usage_date ORDER BY total_bytes DESC, id))::INT AS place,
       id, total_bytes,
       total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY antenna_id, usage_date), 0) AS share
FROM by_user
QUALIFY place <= 5
