-- needs: daily_customers, order_versions
WITH runs(run_at) AS (VALUES (TIMESTAMP '2025-06-01 06:00:00'), (TIMESTAMP '2025-07-01 06:00:00')),
orders_then AS (
  SELECT DISTINCT ON (run_at, order_id) *
  FROM runs JOIN order_versions ON ifnull(_loaded_at, '-infinity') <= run_at
  ORDER BY precedence
), measured AS (
  SELECT c.run_at, c.customer_id, c.loyalty_tier, count(order_id) AS n,
    ifnull(c.run_at::DATE - max(order_date)::DATE, 999) AS days
  FROM daily_customers c
  LEFT JOIN orders_then o ON o.run_at = c.run_at AND o.customer_id = c.customer_id
    AND ifnull(order_status, '') NOT IN ('cancelled', 'returned')
  WHERE is_active AND c.run_at IN (FROM runs)
  GROUP BY 1, 2, 3
)
SELECT DISTINCT ON (customer_id) customer_id, n AS total_orders, days::INT AS recency_days,
  ifnull((n - min(n) OVER w) / nullif(max(n) OVER w - min(n) OVER w, 0), 0) AS frequency_norm,
  ifnull((max(days) OVER w - days) / nullif(max(days) OVER w - min(days) OVER w, 0), 0)
    AS recency_norm,
  CASE loyalty_tier WHEN 'platinum' THEN 4 WHEN 'gold' THEN 3 WHEN 'silver' THEN 2 ELSE 1 END / 4
    AS loyalty_norm,
  run_at AS feature_created_at
FROM measured
WINDOW w AS (PARTITION BY run_at)
ORDER BY run_at DESC
