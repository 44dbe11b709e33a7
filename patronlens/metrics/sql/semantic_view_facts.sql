-- needs: fct_customer_value
SELECT dimension, label, fact, count(*) AS customers, sum(value) AS sum_value,
  avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM (
  SELECT * REPLACE (
    is_active::VARCHAR AS is_active,
    high_risk_device_flag::VARCHAR AS high_risk_device_flag,
    multiple_cards_flag::VARCHAR AS multiple_cards_flag,
    has_chargeback_flag::VARCHAR AS has_chargeback_flag,
    strftime(first_order_date, '%Y-%m') AS first_order_date,
    strftime(last_order_date, '%Y-%m') AS last_order_date,
    strftime(signup_date, '%Y-%m') AS signup_date)
  FROM fct_customer_value)
UNPIVOT INCLUDE NULLS (label FOR dimension IN (
  loyalty_tier, tenure_band, age_band, gender, region, state, city, acquisition_channel, is_active,
  risk_tier, high_risk_device_flag, multiple_cards_flag, has_chargeback_flag, first_order_date,
  last_order_date, signup_date))
UNPIVOT (value FOR fact IN (
  total_revenue, revenue_last_30d, revenue_last_90d, avg_order_value, max_order_value,
  total_orders, orders_last_30d, orders_last_90d, recency_days, return_rate, discount_ratio,
  total_sessions, sessions_last_30d, cart_abandon_rate, cart_to_purchase_rate,
  avg_session_duration_seconds, email_open_rate, email_click_rate, email_conversion_rate,
  total_campaigns_received, campaigns_converted, failed_txn_rate, chargeback_rate,
  chargeback_count, refund_rate, fraud_signal_count, customer_value_score, churn_risk_score,
  personalization_score))
GROUP BY dimension, label, fact
