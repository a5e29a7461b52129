-- The stored users, and the first load of each id that is not among them.
SELECT id, name, email, quota FROM user_metadata
UNION ALL
SELECT id, name, email, quota
FROM user_loads ANTI JOIN user_metadata USING (id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_id) = 1
