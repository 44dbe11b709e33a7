-- needs: fct_customer_value
WITH active AS (FROM fct_customer_value WHERE is_active),
measured AS (
  SELECT customer_id, generate_subscripts(inputs, 1) AS feature, unnest(inputs) AS x
  FROM (SELECT customer_id, [recency_days, total_orders, total_revenue, avg_order_value,
    email_click_rate, sessions_last_30d, cart_abandon_rate, discount_ratio, category_entropy]
      AS inputs
    FROM active)
), scaled AS (
  SELECT customer_id, list((x - low) / nullif(high - low, 0) ORDER BY feature) AS s
  FROM measured
  JOIN (SELECT feature, min(x) AS low, max(x) AS high FROM measured GROUP BY 1) USING (feature)
  GROUP BY customer_id
)
SELECT customer_id, customer_sk, recency_days, total_orders, total_revenue, avg_order_value,
  orders_last_90d, revenue_last_90d, email_open_rate, email_click_rate, sessions_last_30d,
  cart_abandon_rate, discount_ratio, category_entropy, customer_value_score, churn_risk_score,
  personalization_score, top_category_1, preferred_channel, time_of_day_preference,
  loyalty_tier_rank, tenure_days, risk_tier, fraud_signal_count,
  ifnull(1 - s[1], 0) AS recency_norm, ifnull(s[2], 0) AS frequency_norm,
  ifnull(s[3], 0) AS monetary_norm, ifnull(s[4], 0) AS avg_order_value_norm,
  ifnull(s[5], 0) AS email_engagement_norm, ifnull(s[6], 0) AS session_activity_norm,
  ifnull(1 - s[7], 0) AS conversion_propensity_norm, ifnull(1 - s[8], 0) AS price_sensitivity_norm,
  ifnull(s[9], 0) AS category_diversity_norm, loyalty_tier_rank / 4 AS loyalty_norm,
  refreshed_at AS feature_created_at
FROM active JOIN scaled USING (customer_id)
