-- needs: expected_values
SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (
  SELECT 'raw_customers', 'customer_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM raw_customers GROUP BY customer_id HAVING count(customer_id) > 1)
  UNION ALL SELECT 'raw_customers', 'customer_id', 'not_null', 'error', count(*)
    FROM raw_customers WHERE customer_id IS NULL
  UNION ALL SELECT 'raw_customers', 'email', 'not_null', 'error', count(*)
    FROM raw_customers WHERE email IS NULL
  UNION ALL SELECT 'raw_customers', 'signup_date', 'not_null', 'error', count(*)
    FROM raw_customers WHERE signup_date IS NULL
  UNION ALL SELECT 'raw_customers', 'loyalty_tier', 'accepted_values', 'warn',
      count(DISTINCT loyalty_tier)
    FROM raw_customers ANTI JOIN expected_values ON list_name = 'tiers' AND word = loyalty_tier
  UNION ALL SELECT 'raw_orders', 'order_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM raw_orders GROUP BY order_id HAVING count(order_id) > 1)
  UNION ALL SELECT 'raw_orders', 'order_id', 'not_null', 'error', count(*)
    FROM raw_orders WHERE order_id IS NULL
  UNION ALL SELECT 'raw_orders', 'customer_id', 'not_null', 'error', count(*)
    FROM raw_orders WHERE customer_id IS NULL
  UNION ALL SELECT 'raw_orders', 'order_date', 'not_null', 'error', count(*)
    FROM raw_orders WHERE order_date IS NULL
  UNION ALL SELECT 'raw_orders', 'order_status', 'accepted_values', 'error',
      count(DISTINCT order_status)
    FROM raw_orders ANTI JOIN expected_values
      ON list_name = 'order statuses' AND word = order_status
  UNION ALL SELECT 'raw_order_items', 'order_item_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM raw_order_items GROUP BY order_item_id HAVING count(order_item_id) > 1)
  UNION ALL SELECT 'raw_order_items', 'order_item_id', 'not_null', 'error', count(*)
    FROM raw_order_items WHERE order_item_id IS NULL
  UNION ALL SELECT 'raw_order_items', 'order_id', 'not_null', 'error', count(*)
    FROM raw_order_items WHERE order_id IS NULL
  UNION ALL SELECT 'raw_order_items', 'product_id', 'not_null', 'error', count(*)
    FROM raw_order_items WHERE product_id IS NULL
  UNION ALL SELECT 'raw_transactions', 'transaction_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM raw_transactions GROUP BY transaction_id HAVING count(transaction_id) > 1)
  UNION ALL SELECT 'raw_transactions', 'transaction_id', 'not_null', 'error', count(*)
    FROM raw_transactions WHERE transaction_id IS NULL
  UNION ALL SELECT 'raw_transactions', 'customer_id', 'not_null', 'error', count(*)
    FROM raw_transactions WHERE customer_id IS NULL
  UNION ALL SELECT 'raw_transactions', 'payment_status', 'accepted_values', 'error',
      count(DISTINCT payment_status)
    FROM raw_transactions ANTI JOIN expected_values
      ON list_name = 'payment statuses' AND word = payment_status
  UNION ALL SELECT 'raw_clickstream', 'event_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM raw_clickstream GROUP BY event_id HAVING count(event_id) > 1)
  UNION ALL SELECT 'raw_clickstream', 'event_id', 'not_null', 'error', count(*)
    FROM raw_clickstream WHERE event_id IS NULL
  UNION ALL SELECT 'raw_clickstream', 'event_timestamp', 'not_null', 'error', count(*)
    FROM raw_clickstream WHERE event_timestamp IS NULL
  UNION ALL SELECT 'raw_campaigns', 'campaign_response_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM raw_campaigns GROUP BY campaign_response_id
      HAVING count(campaign_response_id) > 1)
  UNION ALL SELECT 'raw_campaigns', 'campaign_response_id', 'not_null', 'error', count(*)
    FROM raw_campaigns WHERE campaign_response_id IS NULL
  UNION ALL SELECT 'raw_campaigns', 'customer_id', 'not_null', 'error', count(*)
    FROM raw_campaigns WHERE customer_id IS NULL
  UNION ALL SELECT 'raw_products', 'product_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM raw_products GROUP BY product_id HAVING count(product_id) > 1)
  UNION ALL SELECT 'raw_products', 'product_id', 'not_null', 'error', count(*)
    FROM raw_products WHERE product_id IS NULL
  UNION ALL SELECT 'raw_products', 'base_price', 'not_null', 'error', count(*)
    FROM raw_products WHERE base_price IS NULL
) tests(relation, column_name, test, severity, failures)
