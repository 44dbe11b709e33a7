-- needs: fct_customer_value
WITH calendar AS (
  SELECT grain, date_trunc(grain, day)::DATE AS period_start, day::DATE AS day, tier
  FROM generate_series(DATE '2024-11-15', DATE '2025-06-25', INTERVAL 1 DAY) days(day),
    unnest(['day', 'week', 'month', 'quarter', 'year']) grains(grain),
    unnest(['gold', 'platinum', NULL]) tiers(tier)
)
SELECT grain, period_start, tier AS loyalty_tier, count(customer_id) AS total_customers,
  count(*) FILTER (is_active) AS active_customers,
  count(*) FILTER (risk_tier = 'HIGH') AS high_risk_customer_count,
  ifnull(sum(total_revenue), 0)::DECIMAL(22, 2) AS total_revenue,
  avg(customer_value_score) AS avg_customer_value_score,
  avg(churn_risk_score) AS avg_churn_risk_score,
  high_risk_customer_count / nullif(active_customers, 0) AS churn_rate,
  sum(total_revenue) / nullif(active_customers, 0) AS revenue_per_active_customer
FROM calendar
LEFT JOIN fct_customer_value
  ON last_order_date::DATE = day AND loyalty_tier IS NOT DISTINCT FROM tier
GROUP BY grain, period_start, tier
