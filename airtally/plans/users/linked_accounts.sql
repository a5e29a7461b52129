-- Each id with the smallest id that it reaches over shared emails, and that account's totals.
WITH RECURSIVE contacts AS (
    SELECT DISTINCT id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM (SELECT id, email FROM user_metadata UNION ALL SELECT id, email FROM user_loads)
    WHERE id IS NOT NULL
), stars AS (
    SELECT id, min(id) OVER (PARTITION BY email) AS centre FROM contacts WHERE email <> ''
), links AS (
    SELECT id AS source, centre AS target FROM stars UNION SELECT centre, id FROM stars
), reach AS (
    SELECT id, id AS reached FROM contacts
    WHERE NOT EXISTS (SELECT 1 FROM links WHERE source = id AND target < id)
    UNION
    SELECT target, reached FROM reach JOIN links ON id = source WHERE reached < target
), members AS (
    SELECT id, min(reached) AS account_id FROM reach GROUP BY id
), traffic AS (
    SELECT id, sum(bytes) AS bytes FROM usage_events GROUP BY id
)
SELECT id, account_id, count(*) OVER account AS account_users,
       coalesce(sum(bytes) OVER account, 0)::BIGINT AS account_bytes
FROM members LEFT JOIN traffic USING (id)
WINDOW account AS (PARTITION BY account_id)
