-- needs: dq_staging_tests
-- The records of the audit job, without the id and time that each gets when it is written.
SELECT 'daily_build' AS job_name, 'STAGING' AS layer, step, 'SUCCESS' AS status, rows_loaded,
  NULL::BIGINT AS rows_failed, NULL::VARCHAR AS error_message
FROM (
  SELECT 'stg_customers', count(*) FROM stg_customers
  UNION ALL SELECT 'stg_orders', count(*) FROM stg_orders
  UNION ALL SELECT 'stg_order_items', count(*) FROM stg_order_items
  UNION ALL SELECT 'stg_transactions', count(*) FROM stg_transactions
  UNION ALL SELECT 'stg_events', count(*) FROM stg_events
  UNION ALL SELECT 'stg_campaigns', count(*) FROM stg_campaigns
  UNION ALL SELECT 'stg_products', count(*) FROM stg_products
) steps(step, rows_loaded)
UNION ALL
SELECT relation, 'DQ', test || '_' || column_name, 'FAILED', NULL, failures,
  printf('%s_%s failed with %d rows', test, column_name, failures)
FROM dq_staging_tests
WHERE failures > 0
