-- needs: expected_values, dim_customers, fct_orders
-- needs: fct_transactions, fct_campaigns, fct_customer_value
SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (
  SELECT 'dim_customers', 'customer_sk', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM dim_customers GROUP BY customer_sk HAVING count(customer_sk) > 1)
  UNION ALL SELECT 'dim_customers', 'customer_sk', 'not_null', 'error', count(*)
    FROM dim_customers WHERE customer_sk IS NULL
  UNION ALL SELECT 'dim_customers', 'customer_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM dim_customers GROUP BY customer_id HAVING count(customer_id) > 1)
  UNION ALL SELECT 'dim_customers', 'customer_id', 'not_null', 'error', count(*)
    FROM dim_customers WHERE customer_id IS NULL
  UNION ALL SELECT 'dim_customers', 'email', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM dim_customers GROUP BY email HAVING count(email) > 1)
  UNION ALL SELECT 'dim_customers', 'email', 'not_null', 'error', count(*)
    FROM dim_customers WHERE email IS NULL
  UNION ALL SELECT 'dim_customers', 'loyalty_tier', 'accepted_values', 'error',
      count(DISTINCT loyalty_tier)
    FROM dim_customers ANTI JOIN expected_values ON list_name = 'tiers' AND word = loyalty_tier
  UNION ALL SELECT 'fct_orders', 'order_sk', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM fct_orders GROUP BY order_sk HAVING count(order_sk) > 1)
  UNION ALL SELECT 'fct_orders', 'order_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM fct_orders GROUP BY order_id HAVING count(order_id) > 1)
  UNION ALL SELECT 'fct_orders', 'order_date', 'not_null', 'error', count(*)
    FROM fct_orders WHERE order_date IS NULL
  UNION ALL SELECT 'fct_orders', 'order_status', 'accepted_values', 'error',
      count(DISTINCT order_status)
    FROM fct_orders ANTI JOIN expected_values
      ON list_name = 'order statuses' AND word = order_status
  UNION ALL SELECT 'fct_orders', 'channel', 'accepted_values', 'warn', count(DISTINCT channel)
    FROM fct_orders ANTI JOIN expected_values ON list_name = 'channels' AND word = channel
  UNION ALL SELECT 'fct_orders', 'customer_id', 'relationships', 'warn', count(*)
    FROM fct_orders ANTI JOIN dim_customers USING (customer_id)
  UNION ALL SELECT 'fct_transactions', 'transaction_sk', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM fct_transactions GROUP BY transaction_sk HAVING count(transaction_sk) > 1)
  UNION ALL SELECT 'fct_transactions', 'transaction_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM fct_transactions GROUP BY transaction_id HAVING count(transaction_id) > 1)
  UNION ALL SELECT 'fct_transactions', 'transaction_date', 'not_null', 'error', count(*)
    FROM fct_transactions WHERE transaction_date IS NULL
  UNION ALL SELECT 'fct_transactions', 'payment_status', 'accepted_values', 'error',
      count(DISTINCT payment_status)
    FROM fct_transactions ANTI JOIN expected_values
      ON list_name = 'payment statuses' AND word = payment_status
  UNION ALL SELECT 'fct_transactions', 'device_type', 'accepted_values', 'warn',
      count(DISTINCT device_type)
    FROM fct_transactions ANTI JOIN expected_values ON list_name = 'devices' AND word = device_type
  UNION ALL SELECT 'fct_transactions', 'customer_id', 'relationships', 'warn', count(*)
    FROM fct_transactions ANTI JOIN dim_customers USING (customer_id)
  UNION ALL SELECT 'fct_campaigns', 'campaign_response_sk', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM fct_campaigns GROUP BY campaign_response_sk
      HAVING count(campaign_response_sk) > 1)
  UNION ALL SELECT 'fct_campaigns', 'campaign_response_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM fct_campaigns GROUP BY campaign_response_id
      HAVING count(campaign_response_id) > 1)
  UNION ALL SELECT 'fct_campaigns', 'sent_at', 'not_null', 'error', count(*)
    FROM fct_campaigns WHERE sent_at IS NULL
  UNION ALL SELECT 'fct_campaigns', 'campaign_type', 'accepted_values', 'error',
      count(DISTINCT campaign_type)
    FROM fct_campaigns ANTI JOIN expected_values ON list_name = 'messages' AND word = campaign_type
  UNION ALL SELECT 'fct_campaigns', 'customer_id', 'relationships', 'warn', count(*)
    FROM fct_campaigns ANTI JOIN dim_customers USING (customer_id)
  UNION ALL SELECT 'fct_customer_value', 'customer_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM fct_customer_value GROUP BY customer_id HAVING count(customer_id) > 1)
  UNION ALL SELECT 'fct_customer_value', 'customer_sk', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM fct_customer_value GROUP BY customer_sk HAVING count(customer_sk) > 1)
  UNION ALL SELECT 'fct_customer_value', 'customer_value_score', 'not_null', 'error', count(*)
    FROM fct_customer_value WHERE customer_value_score IS NULL
  UNION ALL SELECT 'fct_customer_value', 'churn_risk_score', 'not_null', 'error', count(*)
    FROM fct_customer_value WHERE churn_risk_score IS NULL
  UNION ALL SELECT 'fct_customer_value', 'personalization_score', 'not_null', 'error', count(*)
    FROM fct_customer_value WHERE personalization_score IS NULL
  UNION ALL SELECT 'fct_customer_value', 'risk_tier', 'not_null', 'error', count(*)
    FROM fct_customer_value WHERE risk_tier IS NULL
) tests(relation, column_name, test, severity, failures)
