-- needs: stg_customers, valid_orders, stg_order_items, stg_events, stg_campaigns
SELECT * FROM (
  SELECT customer_id, product_id, email, max(event_timestamp) AS last_added_at,
    count(*) AS times_added
  FROM stg_customers JOIN stg_events USING (customer_id)
  WHERE is_active AND is_add_to_cart AND product_id IS NOT NULL
    AND event_timestamp BETWEEN '2025-06-24 06:00:00' AND '2025-07-01 06:00:00'
  GROUP BY 1, 2, 3) cart
WHERE customer_id NOT IN (SELECT customer_id FROM stg_campaigns WHERE is_unsubscribed)
  AND NOT EXISTS (FROM stg_events e
    WHERE e.customer_id = cart.customer_id AND e.product_id = cart.product_id
      AND event_type IN ('remove_from_cart', 'purchase') AND event_timestamp >= last_added_at)
  AND NOT EXISTS (FROM valid_orders o JOIN stg_order_items i USING (order_id)
    WHERE o.customer_id = cart.customer_id AND i.product_id = cart.product_id
      AND order_date >= last_added_at)
