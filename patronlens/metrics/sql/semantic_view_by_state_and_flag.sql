-- needs: fct_customer_value
SELECT state, has_chargeback_flag, count(*) AS total_customers,
  count(*) FILTER (is_active) AS active_customers,
  sum(total_revenue)::DECIMAL(22, 2) AS total_revenue,
  sum(revenue_last_30d)::DECIMAL(22, 2) AS revenue_last_30d,
  sum(revenue_last_90d)::DECIMAL(22, 2) AS revenue_last_90d,
  avg(avg_order_value) AS avg_order_value,
  avg(total_revenue) AS revenue_per_customer,
  avg(customer_value_score) AS avg_customer_value_score,
  avg(churn_risk_score) AS avg_churn_risk_score,
  avg(personalization_score) AS avg_personalization_score,
  avg(fraud_signal_count) AS avg_fraud_signal_count,
  count(*) FILTER (risk_tier = 'HIGH') AS high_risk_customers,
  high_risk_customers / total_customers AS churn_rate,
  avg(cart_abandon_rate) AS avg_cart_abandon_rate,
  avg(email_open_rate) AS avg_email_open_rate,
  avg(email_click_rate) AS avg_email_click_rate,
  avg(failed_txn_rate) AS avg_failed_txn_rate,
  avg(chargeback_rate) AS avg_chargeback_rate
FROM fct_customer_value
GROUP BY state, has_chargeback_flag
