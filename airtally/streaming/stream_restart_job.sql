-- The closed five-minute totals of two runs, the second of which ignores what the first has closed.
WITH limits AS (
    SELECT *, window_start + INTERVAL 5 MINUTE AS window_end,
           received_at < TIMESTAMP '2024-03-05 08:02:30' AS in_first_run,
           max("timestamp") FILTER (in_first_run) OVER () - INTERVAL 1 MINUTE AS first_limit,
           max("timestamp") OVER () - INTERVAL 1 MINUTE AS last_limit
    FROM matched_messages
), closed AS (
    SELECT *, CASE WHEN window_end <= first_limit THEN 1 ELSE 2 END AS run_no
    FROM limits
    WHERE window_end <= last_limit AND (in_first_run OR run_no = 2)
)
SELECT window_start AS "timestamp", antenna_id AS id, sum(bytes)::BIGINT AS value,
       'antenna_bytes_total' AS type, run_no
FROM closed GROUP BY window_start, antenna_id, run_no
UNION ALL
SELECT window_start, id, sum(bytes)::BIGINT, 'user_bytes_total', run_no
FROM closed GROUP BY window_start, id, run_no
UNION ALL
SELECT window_start, app, sum(bytes)::BIGINT, 'app_bytes_total', run_no
FROM closed GROUP BY window_start, app, run_no
