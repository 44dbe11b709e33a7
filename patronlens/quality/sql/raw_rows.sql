-- The rows of all raw tables, reduced to what the reports on them need.
SELECT source, spelling, lower(trim(spelling, ' ')) AS record_id, _loaded_at,
  json_merge_patch(whole, json_object(json_keys(whole)[1], NULL, '_source_file', NULL,
    '_loaded_at', NULL))::VARCHAR AS content
FROM (
  SELECT 'customers', customer_id, _loaded_at, to_json(r) FROM raw_customers r
  UNION ALL SELECT 'orders', order_id, _loaded_at, to_json(r) FROM raw_orders r
  UNION ALL SELECT 'order_items', order_item_id, _loaded_at, to_json(r) FROM raw_order_items r
  UNION ALL SELECT 'transactions', transaction_id, _loaded_at, to_json(r) FROM raw_transactions r
  UNION ALL SELECT 'clickstream', event_id, _loaded_at, to_json(r) FROM raw_clickstream r
  UNION ALL SELECT 'campaigns', campaign_response_id, _loaded_at, to_json(r) FROM raw_campaigns r
  UNION ALL SELECT 'products', product_id, _loaded_at, to_json(r) FROM raw_products r
) loaded(source, spelling, _loaded_at, whole)
