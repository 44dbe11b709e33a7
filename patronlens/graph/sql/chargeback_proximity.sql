-- needs: device_users
WITH RECURSIVE reached(customer_id, hops, nearest_source_id) USING KEY (customer_id) AS (
  SELECT DISTINCT customer_id, 0, customer_id FROM stg_transactions WHERE is_chargeback
  UNION ALL
  SELECT customer_id, min(steps) + 1, min(source)
  FROM (SELECT device_id, min(hops) AS steps, min(nearest_source_id) AS source
    FROM reached JOIN device_users USING (customer_id) GROUP BY device_id)
  JOIN device_users USING (device_id)
  WHERE customer_id NOT IN (SELECT customer_id FROM recurring.reached)
  GROUP BY customer_id
)
SELECT * FROM reached
