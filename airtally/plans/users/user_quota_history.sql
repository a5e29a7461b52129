-- Each id's periods of equal quota.
WITH settings AS (
    SELECT id, NULL::TIMESTAMP AS valid_from, max(quota) AS quota
    FROM user_metadata WHERE id IS NOT NULL GROUP BY id
    UNION ALL
    SELECT id, effective_at, quota
    FROM utc_loads WHERE id IS NOT NULL AND effective_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, effective_at ORDER BY load_id DESC) = 1
), changes AS (
    SELECT * FROM settings
    WINDOW in_time AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR quota IS DISTINCT FROM lag(quota) OVER in_time
)
SELECT id, (row_number() OVER periods)::INT AS version, quota, valid_from, lead(valid_from) OVER periods AS valid_to
FROM changes
WINDOW periods AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
