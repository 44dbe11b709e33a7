-- needs: fct_customer_value
SELECT ['cell', 'tenure', 'tier', 'total'][1 + grouping(tenure_band, loyalty_tier)] AS level,
  tenure_band, loyalty_tier, count(*) AS customers, avg(churn_risk_score) AS avg_churn_risk_score,
  median(churn_risk_score) AS median_churn_risk_score,
  count(*) FILTER (round(churn_risk_score, 9) >= 70) AS at_risk_customers,
  sum(if(round(churn_risk_score, 9) >= 70, total_revenue, 0))::DECIMAL(22, 2) AS revenue_at_risk
FROM fct_customer_value
WHERE is_active
GROUP BY CUBE (tenure_band, loyalty_tier)
HAVING count(*) > 0
