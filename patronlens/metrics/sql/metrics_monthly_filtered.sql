-- needs: stg_customers, customer_order_features
SELECT date_trunc('month', last_order_date)::DATE AS month, region, count(*) AS total_customers,
  sum(ifnull(total_revenue, 0))::DECIMAL(22, 2) AS total_revenue,
  avg(ifnull(avg_order_value, 0)) AS avg_order_value,
  avg(ifnull(total_orders, 0)) AS avg_total_orders,
  avg(ifnull(recency_days, 999)) AS avg_recency_days
FROM stg_customers LEFT JOIN customer_order_features USING (customer_id)
WHERE is_active AND loyalty_tier IN ('gold', 'platinum')
GROUP BY 1, 2
