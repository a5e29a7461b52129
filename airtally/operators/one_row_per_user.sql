-- The row of each id with the highest quota, then the smallest email.
SELECT id, email, quota
FROM user_metadata
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY quota DESC NULLS LAST, email NULLS LAST) = 1
