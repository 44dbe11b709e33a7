-- needs: segment_assignment
SELECT segment_id, segment_name, count(*) AS customers,
  count(*) FILTER (matching_segments >= 2) AS contested,
  sum(ifnull(total_revenue, 0))::DECIMAL(22, 2) AS total_revenue,
  avg(customer_value_score) AS avg_customer_value_score,
  avg(churn_risk_score) AS avg_churn_risk_score,
  count(*) / (SELECT count(*) FROM stg_customers WHERE is_active) AS customer_share
FROM segment_assignment LEFT JOIN customer_order_features USING (customer_id)
GROUP BY segment_id, segment_name
