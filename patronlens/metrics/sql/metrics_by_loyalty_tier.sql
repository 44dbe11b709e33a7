-- needs: fct_customer_value
SELECT loyalty_tier, count(*) AS total_customers, count(*) FILTER (is_active) AS active_customers,
  sum(total_revenue)::DECIMAL(22, 2) AS total_revenue,
  sum(revenue_last_30d)::DECIMAL(22, 2) AS revenue_last_30d,
  sum(revenue_last_90d)::DECIMAL(22, 2) AS revenue_last_90d,
  avg(avg_order_value) AS avg_order_value,
  avg(customer_value_score) AS avg_customer_value_score,
  avg(churn_risk_score) AS avg_churn_risk_score,
  avg(personalization_score) AS avg_personalization_score,
  avg(recency_days) AS avg_recency_days,
  count(*) FILTER (risk_tier = 'HIGH') AS high_risk_customer_count,
  high_risk_customer_count / nullif(active_customers, 0) AS churn_rate,
  avg(cart_abandon_rate) AS avg_cart_abandon_rate,
  avg(email_open_rate) AS avg_email_open_rate,
  avg(email_click_rate) AS avg_email_click_rate,
  avg(failed_txn_rate) AS avg_failed_txn_rate,
  avg(chargeback_rate) AS avg_chargeback_rate,
  sum(total_revenue) / nullif(active_customers, 0) AS revenue_per_active_customer
FROM fct_customer_value
GROUP BY loyalty_tier
