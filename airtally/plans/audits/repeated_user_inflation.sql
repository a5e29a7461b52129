-- The ids stored more than once, with their true and their excess bytes.
WITH repeated AS (
    SELECT id, count(*) AS user_rows, count(DISTINCT (name, email, quota)) AS variants
    FROM user_metadata
    WHERE id IS NOT NULL
    GROUP BY id
    HAVING count(*) > 1
)
SELECT id, user_rows, variants, count(bytes) AS events, coalesce(sum(bytes), 0)::BIGINT AS true_bytes,
       true_bytes * (user_rows - 1) AS excess_bytes
FROM repeated LEFT JOIN metered_events USING (id)
GROUP BY id, user_rows, variants
