-- needs: expected_values, customer_order_features, customer_payment_features
-- needs: customer_fraud_signals, customer_session_features, customer_top_categories
SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (
  SELECT 'customer_order_features', 'customer_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM customer_order_features GROUP BY customer_id HAVING count(customer_id) > 1)
  UNION ALL SELECT 'customer_order_features', 'customer_id', 'not_null', 'error', count(*)
    FROM customer_order_features WHERE customer_id IS NULL
  UNION ALL SELECT 'customer_order_features', 'total_revenue', 'not_null', 'error', count(*)
    FROM customer_order_features WHERE total_revenue IS NULL
  UNION ALL SELECT 'customer_order_features', 'recency_days', 'not_null', 'error', count(*)
    FROM customer_order_features WHERE recency_days IS NULL
  UNION ALL SELECT 'customer_order_features', 'preferred_channel', 'accepted_values', 'warn',
      count(DISTINCT preferred_channel)
    FROM customer_order_features ANTI JOIN expected_values
      ON list_name = 'channels' AND word = preferred_channel
  UNION ALL SELECT 'customer_payment_features', 'customer_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM customer_payment_features GROUP BY customer_id
      HAVING count(customer_id) > 1)
  UNION ALL SELECT 'customer_payment_features', 'customer_id', 'not_null', 'error', count(*)
    FROM customer_payment_features WHERE customer_id IS NULL
  UNION ALL SELECT 'customer_payment_features', 'failed_txn_rate', 'not_null', 'error', count(*)
    FROM customer_payment_features WHERE failed_txn_rate IS NULL
  UNION ALL SELECT 'customer_fraud_signals', 'customer_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM customer_fraud_signals GROUP BY customer_id HAVING count(customer_id) > 1)
  UNION ALL SELECT 'customer_fraud_signals', 'customer_id', 'not_null', 'error', count(*)
    FROM customer_fraud_signals WHERE customer_id IS NULL
  UNION ALL SELECT 'customer_fraud_signals', 'fraud_signal_count', 'not_null', 'error', count(*)
    FROM customer_fraud_signals WHERE fraud_signal_count IS NULL
  UNION ALL SELECT 'customer_fraud_signals', 'risk_tier', 'accepted_values', 'error',
      count(DISTINCT risk_tier)
    FROM customer_fraud_signals ANTI JOIN expected_values
      ON list_name = 'risk tiers' AND word = risk_tier
  UNION ALL SELECT 'customer_session_features', 'customer_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM customer_session_features GROUP BY customer_id
      HAVING count(customer_id) > 1)
  UNION ALL SELECT 'customer_session_features', 'customer_id', 'not_null', 'error', count(*)
    FROM customer_session_features WHERE customer_id IS NULL
  UNION ALL SELECT 'customer_session_features', 'cart_abandon_rate', 'not_null', 'error', count(*)
    FROM customer_session_features WHERE cart_abandon_rate IS NULL
  UNION ALL SELECT 'customer_session_features', 'preferred_device', 'accepted_values', 'warn',
      count(DISTINCT preferred_device)
    FROM customer_session_features ANTI JOIN expected_values
      ON list_name = 'devices' AND word = preferred_device
  UNION ALL SELECT 'customer_top_categories', 'customer_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM customer_top_categories GROUP BY customer_id HAVING count(customer_id) > 1)
  UNION ALL SELECT 'customer_top_categories', 'customer_id', 'not_null', 'error', count(*)
    FROM customer_top_categories WHERE customer_id IS NULL
  UNION ALL SELECT 'customer_top_categories', 'top_category_1', 'not_null', 'error', count(*)
    FROM customer_top_categories WHERE top_category_1 IS NULL
  UNION ALL SELECT 'customer_top_categories', 'overall_discount_item_ratio', 'not_null', 'error',
      count(*)
    FROM customer_top_categories WHERE overall_discount_item_ratio IS NULL
) tests(relation, column_name, test, severity, failures)
