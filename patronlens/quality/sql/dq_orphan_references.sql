-- needs: stg_customers, stg_orders, stg_order_items, stg_transactions, stg_campaigns, stg_products
SELECT relation, column_name, missing_id, count(*) AS orphan_rows,
  CASE column_name
    WHEN 'customer_id' THEN missing_id IN (SELECT customer_id FROM customer_versions)
    WHEN 'order_id' THEN missing_id IN (SELECT order_id FROM order_versions)
    ELSE missing_id IN (SELECT product_id FROM product_versions) END AS seen_in_raw
FROM (
  SELECT 'orders', 'customer_id', customer_id
    FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
  UNION ALL SELECT 'transactions', 'customer_id', customer_id
    FROM stg_transactions ANTI JOIN stg_customers USING (customer_id)
  UNION ALL SELECT 'campaigns', 'customer_id', customer_id
    FROM stg_campaigns ANTI JOIN stg_customers USING (customer_id)
  UNION ALL SELECT 'order_items', 'order_id', order_id
    FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
  UNION ALL SELECT 'transactions', 'order_id', order_id
    FROM stg_transactions ANTI JOIN stg_orders USING (order_id)
  UNION ALL SELECT 'order_items', 'product_id', product_id
    FROM stg_order_items ANTI JOIN stg_products USING (product_id)
) orphans(relation, column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY relation, column_name, missing_id
