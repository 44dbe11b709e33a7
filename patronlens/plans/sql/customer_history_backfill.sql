-- needs: daily_customers
SELECT customer_id, min(run_at) AS valid_from,
  nullif(max(run_at), '2025-07-01 06:00:00') + INTERVAL 1 DAY AS valid_to,
  (row_number() OVER (PARTITION BY customer_id ORDER BY min(run_at)))::INT AS version,
  loyalty_tier, is_active, acquisition_channel, region, city, state
FROM (
  SELECT *, run_at::DATE - (row_number() OVER (PARTITION BY customer_id, loyalty_tier, is_active,
    acquisition_channel, region, city, state ORDER BY run_at))::INT AS stretch
  FROM daily_customers)
GROUP BY customer_id, loyalty_tier, is_active, acquisition_channel, region, city, state, stretch
