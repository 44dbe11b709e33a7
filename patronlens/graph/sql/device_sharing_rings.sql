-- needs: device_users
-- The lowest customer id spreads from device to device until nobody learns of a lower one.
WITH RECURSIVE members(customer_id, ring_id) USING KEY (customer_id) AS (
  SELECT DISTINCT customer_id, customer_id FROM device_users
  UNION ALL
  SELECT customer_id, min(offered)
  FROM (SELECT device_id, min(ring_id) AS offered
    FROM members JOIN device_users USING (customer_id) GROUP BY device_id)
  JOIN device_users USING (device_id)
  JOIN recurring.members USING (customer_id)
  WHERE offered < ring_id
  GROUP BY customer_id
)
SELECT *, count(*) OVER (PARTITION BY ring_id) AS ring_customers,
  (SELECT count(DISTINCT device_id) FROM members x JOIN device_users USING (customer_id)
    WHERE x.ring_id = m.ring_id) AS ring_devices,
  (SELECT count(*) FROM members x JOIN stg_transactions USING (customer_id)
    WHERE x.ring_id = m.ring_id AND is_chargeback) AS ring_chargebacks
FROM members m
