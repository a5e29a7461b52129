WITH real_events AS (
    SELECT * FROM metered_events SEMI JOIN user_metadata USING (id) WHERE usage_date >= DATE '2010-01-01'
), cohorts AS (
    SELECT id, min(usage_date) AS cohort_date, count(*) OVER (PARTITION BY min(usage_date)) AS cohort_size
    FROM real_events
    GROUP BY id
)
SELECT cohort_date, (usage_date - cohort_date)::INTEGER AS days_later, count(DISTINCT id) AS users,
       sum(bytes)::BIGINT AS total_bytes, count(DISTINCT id) / max(cohort_size) AS retained_share
FROM real_events
JOIN cohorts USING (id)
GROUP BY cohort_date, usage_date
