-- The 274th smallest and the largest of each antenna's 288 five-minute sums of a date.
WITH active AS (
    SELECT antenna_id, usage_date, (hour("timestamp") * 60 + minute("timestamp")) // 5 AS window_no,
           sum(bytes)::BIGINT AS bytes
    FROM metered_events
    WHERE antenna_id IS NOT NULL
    GROUP BY ALL
), all_windows AS (
    SELECT *, unnest(range(288)) AS window_no FROM (SELECT DISTINCT antenna_id, usage_date FROM active)
)
SELECT antenna_id, usage_date, list_sort(list(coalesce(bytes, 0)))[274] AS p95_bytes,
       max(coalesce(bytes, 0)) AS peak_bytes, count(bytes) AS active_windows
FROM all_windows LEFT JOIN active USING (antenna_id, usage_date, window_no)
GROUP BY antenna_id, usage_date
