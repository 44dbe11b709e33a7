-- needs: stg_customers, valid_orders, stg_order_items, stg_events, stg_campaigns
SELECT *,
  CASE WHEN has_category THEN 30 ELSE 0 END
  + CASE WHEN total_sessions > 5 THEN 25 WHEN total_sessions > 0 THEN 10 ELSE 0 END
  + CASE WHEN total_campaigns_received > 3 THEN 25 WHEN total_campaigns_received > 0 THEN 10
      ELSE 0 END
  + CASE WHEN total_orders > 5 THEN 20 WHEN total_orders > 0 THEN 10 ELSE 0 END
    AS personalization_score
FROM (
  SELECT customer_id,
    EXISTS (FROM valid_orders o JOIN stg_order_items USING (order_id)
      WHERE o.customer_id = c.customer_id AND category IS NOT NULL) AS has_category,
    (SELECT count(DISTINCT session_id) FROM stg_events e WHERE e.customer_id = c.customer_id)
      AS total_sessions,
    (SELECT count(*) FROM stg_campaigns m WHERE m.customer_id = c.customer_id)
      AS total_campaigns_received,
    (SELECT count(*) FROM valid_orders o WHERE o.customer_id = c.customer_id) AS total_orders
  FROM stg_customers c)
