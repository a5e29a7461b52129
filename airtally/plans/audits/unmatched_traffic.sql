-- The traffic of the ids that the user table lacks, with the likely cause.
WITH folded_users AS (
    SELECT translate(trim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FROM user_metadata
), unmatched AS (
    SELECT *, translate(trim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM utc_events ANTI JOIN user_metadata USING (id)
)
SELECT id,
       CASE WHEN coalesce(id, '') = '' THEN 'no_id'
            WHEN id IN (SELECT id FROM user_loads) THEN 'pending'
            WHEN folded IN (FROM folded_users) THEN 'misspelt'
            ELSE 'unknown' END AS cause,
       count(*) AS events, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM unmatched
GROUP BY id, folded
