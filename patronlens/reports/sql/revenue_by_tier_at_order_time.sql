-- needs: customer_versions, valid_orders
SELECT date_trunc('month', order_date)::DATE AS month,
  if(email IS NULL, 'ABSENT', ifnull(loyalty_tier, 'UNKNOWN')) AS tier_at_order,
  count(*) AS orders, count(DISTINCT customer_id) AS customers,
  sum(net_revenue)::DECIMAL(22, 2) AS net_revenue
FROM (
  SELECT DISTINCT ON (order_id) o.*, email, loyalty_tier
  FROM valid_orders o
  LEFT JOIN customer_versions c
    ON c.customer_id = o.customer_id AND ifnull(c._loaded_at, '-infinity') <= order_date
  WHERE order_date IS NOT NULL
  ORDER BY precedence)
GROUP BY 1, 2
