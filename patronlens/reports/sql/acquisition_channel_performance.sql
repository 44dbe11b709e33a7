-- needs: stg_customers, valid_orders
SELECT acquisition_channel, year(signup_date)::INT AS signup_year, count(*) AS customers,
  count(*) FILTER (n >= 1) AS buyers, count(*) FILTER (n >= 2) AS repeat_buyers,
  avg(1 - is_active::INT) AS inactive_rate, sum(ifnull(net, 0))::DECIMAL(22, 2) AS net_revenue,
  avg(ifnull(net, 0)) AS revenue_per_customer,
  median(earliest::DATE - signup_date) AS median_days_to_first_order
FROM stg_customers
LEFT JOIN (SELECT customer_id, count(*) AS n, sum(net_revenue) AS net, min(order_date) AS earliest
  FROM valid_orders GROUP BY 1) USING (customer_id)
GROUP BY 1, 2
