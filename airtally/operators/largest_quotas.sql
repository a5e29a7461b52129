-- Each id's largest quota, if it has any.
SELECT id, max(quota) AS quota
FROM user_metadata
WHERE id IS NOT NULL AND quota IS NOT NULL
GROUP BY id
