-- needs: fct_customer_value
-- Every dashboard figure, rounded, for all customers and for each tier, age band and channel.
WITH figures AS (
  SELECT
    CASE 0 WHEN grouping(loyalty_tier) THEN 'loyalty_tier' WHEN grouping(age_band) THEN 'age_band'
      WHEN grouping(acquisition_channel) THEN 'acquisition_channel' END AS dimension,
    coalesce(loyalty_tier, age_band, acquisition_channel, 'None') AS label,
    count(*) AS total_customers, count(*) FILTER (is_active) AS active_customers,
    count(*) FILTER (risk_tier = 'MEDIUM') AS high_risk_customer_count,
    avg(1 - is_active::INT) AS churn_rate,
    sum(total_revenue) AS total_revenue,
    sum(revenue_last_30d) AS revenue_last_30d,
    sum(revenue_last_90d) AS revenue_last_90d,
    avg(p.avg_order_value) FILTER (p.avg_order_value > 0) AS avg_order_value,
    sum(total_revenue) / nullif(active_customers, 0) AS revenue_per_active_customer,
    avg(customer_value_score) AS avg_customer_value_score,
    avg(churn_risk_score) AS avg_churn_risk_score,
    avg(personalization_score) AS avg_personalization_score,
    avg(recency_days) AS avg_recency_days,
    avg(cart_abandon_rate) AS avg_cart_abandon_rate,
    avg(email_open_rate) AS avg_email_open_rate,
    avg(email_click_rate) AS avg_email_click_rate,
    avg(failed_txn_rate) AS avg_failed_txn_rate,
    avg(chargeback_rate) AS avg_chargeback_rate
  FROM fct_customer_value p
  GROUP BY GROUPING SETS ((), loyalty_tier, age_band, acquisition_channel)
)
SELECT dimension, label, metric, round(round(exact * scale, 6)) / scale AS value
FROM (
  SELECT *, CASE WHEN metric LIKE '%rate' THEN 1000
    WHEN metric LIKE '%score'
      OR metric IN ('avg_recency_days', 'revenue_per_active_customer') THEN 10
    ELSE 1 END AS scale
  FROM figures UNPIVOT INCLUDE NULLS (exact FOR metric IN (COLUMNS(* EXCLUDE (dimension, label)))))
