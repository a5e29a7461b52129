SELECT quota, count(DISTINCT id) AS users,
       count(DISTINCT id) FILTER (usage IS NOT NULL) AS active_users,
       count(DISTINCT id) FILTER (usage > quota) AS breaching_users,
       count(usage) AS active_hours,
       count(*) FILTER (usage > quota) AS breach_hours,
       coalesce(sum(usage), 0)::BIGINT AS total_bytes,
       coalesce(sum(usage - quota) FILTER (usage > quota), 0)::BIGINT AS excess_bytes
FROM largest_quotas
LEFT JOIN hourly_usage USING (id)
GROUP BY quota
