-- Usage and overage per user and month of the billing zone.
SELECT id, date_trunc('month', timezone('America/Sao_Paulo', timezone('UTC', hour_start)))::DATE AS billing_month,
       email, quota, sum(usage)::BIGINT AS total_bytes, count(*) AS active_hours,
       count(*) FILTER (usage > quota) AS breach_hours,
       coalesce(sum(usage - quota) FILTER (usage > quota), 0)::BIGINT AS excess_bytes
FROM hourly_usage JOIN one_row_per_user USING (id)
GROUP BY ALL
