-- needs: stg_customers, customer_order_features, customer_payment_features
-- needs: customer_session_features
SELECT *,
  30 * CASE
    WHEN recency_days > 180 THEN 1
    WHEN recency_days > 90 THEN 0.6
    WHEN recency_days > 30 THEN 0.2
    ELSE 0
  END
  + 20 * (1 - least(orders_last_90d / 5, 1))
  + 20 * discount_ratio
  + 15 * failed_txn_rate
  + 15 * least(cart_abandon_rate, 1) AS churn_risk_score
FROM (
  SELECT customer_id,
    ifnull(recency_days, 999) AS recency_days,
    ifnull(orders_last_90d, 0) AS orders_last_90d,
    ifnull(discount_ratio, 0) AS discount_ratio,
    ifnull(failed_txn_rate, 0) AS failed_txn_rate,
    ifnull(cart_abandon_rate, 0) AS cart_abandon_rate
  FROM stg_customers
  LEFT JOIN customer_order_features USING (customer_id)
  LEFT JOIN customer_payment_features USING (customer_id)
  LEFT JOIN customer_session_features USING (customer_id))
