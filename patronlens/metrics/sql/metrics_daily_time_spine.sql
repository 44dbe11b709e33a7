-- needs: stg_customers, customer_order_features
SELECT midnight::DATE AS date_day, count(customer_id) AS total_customers,
  count(*) FILTER (is_active) AS active_customers,
  ifnull(sum(c.total_revenue), 0)::DECIMAL(22, 2) AS total_revenue,
  sum(c.total_revenue) / nullif(active_customers, 0) AS revenue_per_active_customer
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(midnight)
LEFT JOIN (FROM stg_customers JOIN customer_order_features USING (customer_id)) c
  ON last_order_date::DATE = midnight::DATE
GROUP BY midnight
