-- needs: valid_orders
WITH placed AS (
  SELECT customer_id, net_revenue AS net,
    date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort,
    date_diff('month', cohort, order_date)::INT AS months_since_first
  FROM valid_orders
  WHERE order_date IS NOT NULL
), cohorts AS (SELECT cohort, count(DISTINCT customer_id) AS members FROM placed GROUP BY cohort)
SELECT cohort, months_since_first, count(DISTINCT customer_id) AS buyers,
  sum(net)::DECIMAL(22, 2) AS net_revenue, buyers / members AS retention,
  (SELECT sum(e.net) FROM placed e
    WHERE e.cohort = p.cohort AND e.months_since_first <= p.months_since_first) / members
    AS lifetime_value
FROM placed p JOIN cohorts USING (cohort)
GROUP BY cohort, months_since_first, members
