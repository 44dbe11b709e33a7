-- needs: valid_orders
SELECT o.customer_id, count(*) AS placed_orders, count(*) FILTER (o.is_returned) AS returned_orders,
  avg(o.is_returned::INT) AS return_rate, count(v.order_id) AS total_orders,
  ifnull(sum(v.net_revenue), 0)::DECIMAL(22, 2) AS total_revenue,
  sum(if(v.order_date >= '2025-04-02', v.net_revenue, 0))::DECIMAL(22, 2) AS revenue_last_90d,
  sum(if(v.order_date >= '2025-06-01', v.net_revenue, 0))::DECIMAL(22, 2) AS revenue_last_30d,
  avg(v.net_revenue) AS avg_order_value, avg(v.is_discounted::INT) AS discount_ratio,
  mode(v.channel ORDER BY v.channel) AS preferred_channel
FROM stg_orders o LEFT JOIN valid_orders v ON v.order_id = o.order_id
GROUP BY o.customer_id
