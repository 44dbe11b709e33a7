-- needs: fct_customer_value
SELECT dimension, label, count(*) AS total_customers,
  count(*) FILTER (is_active) AS active_customers,
  sum(total_revenue)::DECIMAL(22, 2) AS total_revenue,
  avg(churn_risk_score) AS avg_churn_risk_score,
  count(*) FILTER (risk_tier = 'HIGH') / nullif(active_customers, 0) AS churn_rate
FROM (
  SELECT *,
    unnest(['all', 'loyalty_tier', 'tenure_band', 'age_band', 'region', 'acquisition_channel',
      'risk_tier', 'is_active', 'preferred_channel']) AS dimension,
    unnest(['all', loyalty_tier, tenure_band, age_band, region, acquisition_channel, risk_tier,
      is_active::VARCHAR, preferred_channel]) AS label
  FROM fct_customer_value)
GROUP BY dimension, label
