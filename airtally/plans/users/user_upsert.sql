-- Each id's newest load, and the stored rows of the other ids.
WITH winners AS (
    SELECT id, name, email, quota
    FROM user_loads
    WHERE id IS NOT NULL AND effective_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_at DESC, load_id DESC) = 1
)
SELECT *, CASE WHEN id IN (SELECT id FROM user_metadata) THEN 'updated' ELSE 'inserted' END AS action
FROM winners
UNION ALL
SELECT id, name, email, quota, 'kept' FROM user_metadata ANTI JOIN winners USING (id)
