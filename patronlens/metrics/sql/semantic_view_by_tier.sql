-- needs: metrics_by_loyalty_tier
SELECT loyalty_tier,
  (row_number() OVER (ORDER BY round(avg_customer_value_score, 2) DESC, loyalty_tier))::INT
    AS position,
  total_customers, round(avg_customer_value_score::DECIMAL(18, 9), 2)::DOUBLE AS avg_value_score,
  round(avg_churn_risk_score::DECIMAL(18, 9), 2)::DOUBLE AS avg_churn_risk,
  round(10000 * high_risk_customer_count / total_customers) / 100 AS churn_rate_pct, total_revenue
FROM metrics_by_loyalty_tier
