-- needs: weighted_orders
SELECT customer_id, count(*) AS total_orders,
  count(*) FILTER (order_date >= '2025-04-02') AS orders_last_90d,
  count(*) FILTER (order_date >= '2025-06-01') AS orders_last_30d,
  sum(net_revenue * w)::DECIMAL(22, 2) AS total_revenue,
  sum(if(order_date >= '2025-04-02', net_revenue * w, 0))::DECIMAL(22, 2) AS revenue_last_90d,
  sum(if(order_date >= '2025-06-01', net_revenue * w, 0))::DECIMAL(22, 2) AS revenue_last_30d,
  total_revenue / sum(w) AS avg_order_value,
  max(net_revenue) AS max_order_value, min(net_revenue) AS min_order_value,
  max(order_date) AS last_order_date, min(order_date) AS first_order_date,
  (DATE '2025-07-01' - last_order_date::DATE)::INT AS recency_days,
  sum(w * is_discounted::INT)::BIGINT AS discounted_orders,
  discounted_orders / sum(w) AS discount_ratio,
  sum(discount_amount * w)::DECIMAL(22, 2) AS total_discount_amount,
  0::BIGINT AS returned_orders, 0::DOUBLE AS return_rate,
  (SELECT channel FROM weighted_orders x WHERE x.customer_id = o.customer_id AND channel IS NOT NULL
    GROUP BY 1 ORDER BY sum(x.w) DESC, 1 LIMIT 1) AS preferred_channel,
  (SELECT payment_method FROM weighted_orders x
    WHERE x.customer_id = o.customer_id AND payment_method IS NOT NULL
    GROUP BY 1 ORDER BY sum(x.w) DESC, 1 LIMIT 1) AS preferred_payment_method,
  count(*) FILTER (has_promo) AS promo_orders,
  (SELECT count(DISTINCT category) FROM valid_orders x JOIN stg_order_items USING (order_id)
    WHERE x.customer_id = o.customer_id) AS distinct_categories_purchased,
  floor(sum(order_hour * w) / sum(w) FILTER (order_hour >= 0) + 0.5)::INT AS avg_order_hour,
  sum(if(isodow(order_date) > 5, w, 0))::BIGINT AS weekend_orders,
  weekend_orders / sum(w) AS weekend_order_ratio
FROM weighted_orders o
GROUP BY customer_id
