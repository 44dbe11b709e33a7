-- needs: expected_values, feat_customer_segmentation, feat_fraud_behavior
-- needs: feat_personalization
SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (
  SELECT 'feat_customer_segmentation', 'customer_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM feat_customer_segmentation GROUP BY customer_id
      HAVING count(customer_id) > 1)
  UNION ALL SELECT 'feat_customer_segmentation', 'customer_id', 'not_null', 'error', count(*)
    FROM feat_customer_segmentation WHERE customer_id IS NULL
  UNION ALL SELECT 'feat_fraud_behavior', 'customer_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM feat_fraud_behavior GROUP BY customer_id HAVING count(customer_id) > 1)
  UNION ALL SELECT 'feat_fraud_behavior', 'customer_id', 'not_null', 'error', count(*)
    FROM feat_fraud_behavior WHERE customer_id IS NULL
  UNION ALL SELECT 'feat_fraud_behavior', 'failed_txn_rate_norm', 'not_null', 'error', count(*)
    FROM feat_fraud_behavior WHERE failed_txn_rate_norm IS NULL
  UNION ALL SELECT 'feat_fraud_behavior', 'fraud_signal_norm', 'not_null', 'error', count(*)
    FROM feat_fraud_behavior WHERE fraud_signal_norm IS NULL
  UNION ALL SELECT 'feat_fraud_behavior', 'multiple_cards_flag', 'not_null', 'error', count(*)
    FROM feat_fraud_behavior WHERE multiple_cards_flag IS NULL
  UNION ALL SELECT 'feat_fraud_behavior', 'has_chargeback_flag', 'not_null', 'error', count(*)
    FROM feat_fraud_behavior WHERE has_chargeback_flag IS NULL
  UNION ALL SELECT 'feat_personalization', 'customer_id', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM feat_personalization GROUP BY customer_id HAVING count(customer_id) > 1)
  UNION ALL SELECT 'feat_personalization', 'customer_id', 'not_null', 'error', count(*)
    FROM feat_personalization WHERE customer_id IS NULL
  UNION ALL SELECT 'feat_personalization', 'recommended_channel', 'not_null', 'error', count(*)
    FROM feat_personalization WHERE recommended_channel IS NULL
  UNION ALL SELECT 'feat_personalization', 'recommended_offer_type', 'not_null', 'error', count(*)
    FROM feat_personalization WHERE recommended_offer_type IS NULL
  UNION ALL SELECT 'feat_personalization', 'recommended_channel', 'accepted_values', 'error',
      count(DISTINCT recommended_channel)
    FROM feat_personalization ANTI JOIN expected_values
      ON list_name = 'messages' AND word = recommended_channel
  UNION ALL SELECT 'feat_customer_segmentation', norm, unnest(['not_null', 'in_range']), 'error',
      unnest([count(customer_id) FILTER ((features ->> norm) IS NULL),
        count(*) FILTER ((features ->> norm)::DOUBLE NOT BETWEEN 0 AND 1)])
    FROM (SELECT unnest(['recency', 'frequency', 'monetary', 'avg_order_value', 'email_engagement',
      'session_activity', 'conversion_propensity', 'price_sensitivity', 'category_diversity',
      'loyalty'])
      || '_norm' AS norm)
    LEFT JOIN (SELECT customer_id, to_json(f) AS features FROM feat_customer_segmentation f) ON true
    GROUP BY norm
) tests(relation, column_name, test, severity, failures)
