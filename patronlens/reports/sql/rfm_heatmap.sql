-- needs: stg_customers, customer_order_features
SELECT r_grade, f_grade, m_grade, count(*) AS customers,
  sum(total_revenue)::DECIMAL(22, 2) AS total_revenue, avg(total_orders) AS avg_total_orders
FROM (
  SELECT total_revenue, total_orders,
    (1 + 5 * (rank() OVER (ORDER BY last_order_date::DATE) - 1) // count(*) OVER ())::INT
      AS r_grade,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS f_grade,
    (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER ())::INT AS m_grade
  FROM stg_customers JOIN customer_order_features USING (customer_id)
  WHERE last_order_date IS NOT NULL)
GROUP BY 1, 2, 3
