-- needs: expected_values, stg_customers, stg_orders
-- needs: stg_order_items, stg_transactions, stg_events
-- needs: stg_campaigns, stg_products
SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (
  SELECT 'stg_customers', 'customer_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM stg_customers GROUP BY customer_id HAVING count(customer_id) > 1)
  UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null', 'error', count(*)
    FROM stg_customers WHERE customer_id IS NULL
  UNION ALL SELECT 'stg_customers', 'email', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM stg_customers GROUP BY email HAVING count(email) > 1)
  UNION ALL SELECT 'stg_customers', 'signup_date', 'not_null', 'error', count(*)
    FROM stg_customers WHERE signup_date IS NULL
  UNION ALL SELECT 'stg_customers', 'loyalty_tier', 'accepted_values', 'error',
      count(DISTINCT loyalty_tier)
    FROM stg_customers ANTI JOIN expected_values ON list_name = 'tiers' AND word = loyalty_tier
  UNION ALL SELECT 'stg_customers', 'acquisition_channel', 'accepted_values', 'warn',
      count(DISTINCT acquisition_channel)
    FROM stg_customers ANTI JOIN expected_values
      ON list_name = 'acquisitions' AND word = acquisition_channel
  UNION ALL SELECT 'stg_orders', 'order_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM stg_orders GROUP BY order_id HAVING count(order_id) > 1)
  UNION ALL SELECT 'stg_orders', 'order_id', 'not_null', 'error', count(*)
    FROM stg_orders WHERE order_id IS NULL
  UNION ALL SELECT 'stg_orders', 'order_date', 'not_null', 'error', count(*)
    FROM stg_orders WHERE order_date IS NULL
  UNION ALL SELECT 'stg_orders', 'order_status', 'accepted_values', 'error',
      count(DISTINCT order_status)
    FROM stg_orders ANTI JOIN expected_values
      ON list_name = 'order statuses' AND word = order_status
  UNION ALL SELECT 'stg_orders', 'channel', 'accepted_values', 'warn', count(DISTINCT channel)
    FROM stg_orders ANTI JOIN expected_values ON list_name = 'channels' AND word = channel
  UNION ALL SELECT 'stg_orders', 'payment_method', 'accepted_values', 'warn',
      count(DISTINCT payment_method)
    FROM stg_orders ANTI JOIN expected_values
      ON list_name = 'payment methods' AND word = payment_method
  UNION ALL SELECT 'stg_orders', 'customer_id', 'relationships', 'warn', count(*)
    FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
  UNION ALL SELECT 'stg_order_items', 'order_item_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM stg_order_items GROUP BY order_item_id HAVING count(order_item_id) > 1)
  UNION ALL SELECT 'stg_order_items', 'order_item_id', 'not_null', 'error', count(*)
    FROM stg_order_items WHERE order_item_id IS NULL
  UNION ALL SELECT 'stg_order_items', 'category', 'accepted_values', 'warn',
      count(DISTINCT category)
    FROM stg_order_items ANTI JOIN expected_values ON list_name = 'categories' AND word = category
  UNION ALL SELECT 'stg_transactions', 'transaction_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM stg_transactions GROUP BY transaction_id HAVING count(transaction_id) > 1)
  UNION ALL SELECT 'stg_transactions', 'transaction_id', 'not_null', 'error', count(*)
    FROM stg_transactions WHERE transaction_id IS NULL
  UNION ALL SELECT 'stg_transactions', 'transaction_date', 'not_null', 'error', count(*)
    FROM stg_transactions WHERE transaction_date IS NULL
  UNION ALL SELECT 'stg_transactions', 'payment_status', 'accepted_values', 'error',
      count(DISTINCT payment_status)
    FROM stg_transactions ANTI JOIN expected_values
      ON list_name = 'payment statuses' AND word = payment_status
  UNION ALL SELECT 'stg_transactions', 'device_type', 'accepted_values', 'warn',
      count(DISTINCT device_type)
    FROM stg_transactions ANTI JOIN expected_values ON list_name = 'devices' AND word = device_type
  UNION ALL SELECT 'stg_events', 'event_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM stg_events GROUP BY event_id HAVING count(event_id) > 1)
  UNION ALL SELECT 'stg_events', 'event_id', 'not_null', 'error', count(*)
    FROM stg_events WHERE event_id IS NULL
  UNION ALL SELECT 'stg_events', 'event_type', 'accepted_values', 'warn', count(DISTINCT event_type)
    FROM stg_events ANTI JOIN expected_values ON list_name = 'events' AND word = event_type
  UNION ALL SELECT 'stg_campaigns', 'campaign_response_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM stg_campaigns GROUP BY campaign_response_id
      HAVING count(campaign_response_id) > 1)
  UNION ALL SELECT 'stg_campaigns', 'campaign_response_id', 'not_null', 'error', count(*)
    FROM stg_campaigns WHERE campaign_response_id IS NULL
  UNION ALL SELECT 'stg_campaigns', 'campaign_type', 'accepted_values', 'error',
      count(DISTINCT campaign_type)
    FROM stg_campaigns ANTI JOIN expected_values ON list_name = 'messages' AND word = campaign_type
  UNION ALL SELECT 'stg_products', 'product_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM stg_products GROUP BY product_id HAVING count(product_id) > 1)
  UNION ALL SELECT 'stg_products', 'product_id', 'not_null', 'error', count(*)
    FROM stg_products WHERE product_id IS NULL
  UNION ALL SELECT 'stg_products', 'category', 'accepted_values', 'warn', count(DISTINCT category)
    FROM stg_products ANTI JOIN expected_values ON list_name = 'categories' AND word = category
  UNION ALL SELECT 'stg_products', 'price_band', 'accepted_values', 'warn',
      count(DISTINCT price_band)
    FROM stg_products ANTI JOIN expected_values ON list_name = 'price bands' AND word = price_band
) tests(relation, column_name, test, severity, failures)
