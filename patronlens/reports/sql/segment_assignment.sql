-- needs: score_customer_value, score_churn_risk
SELECT DISTINCT ON (customer_id) customer_id, customer_value_score, churn_risk_score,
  count(segment_id) OVER (PARTITION BY customer_id) AS matching_segments,
  segment_id, segment_name, recommended_action, string_split(activation_channels, '|') AS channels
FROM stg_customers
JOIN score_customer_value USING (customer_id)
JOIN score_churn_risk USING (customer_id)
LEFT JOIN segment_thresholds ON round(churn_risk_score, 9) <= churn_risk_max
  AND round(customer_value_score, 9) BETWEEN value_score_min AND value_score_max
WHERE is_active
ORDER BY segment_id
