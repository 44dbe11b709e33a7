-- needs: stg_customers, valid_orders
SELECT test, record_id, severity, value::DECIMAL(22, 2) AS value
FROM (
  SELECT 'no_negative_revenue', order_id, 'warn', net_revenue FROM valid_orders
    WHERE net_revenue < -500
  UNION ALL SELECT 'no_duplicate_customers', customer_id, 'error', count(*) AS copies
    FROM stg_customers GROUP BY customer_id HAVING copies > 1
  UNION ALL SELECT 'valid_segment_labels', ifnull(segment_id, expected)::VARCHAR, 'error',
      count(segment_id) AS copies
    FROM segment_thresholds FULL JOIN range(6) ids(expected) ON expected = segment_id
    GROUP BY 2 HAVING copies != 1
) failing(test, record_id, severity, value)
