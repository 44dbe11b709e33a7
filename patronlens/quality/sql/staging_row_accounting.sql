-- needs: verify_raw_row_counts, customer_versions, order_versions, item_versions
-- needs: payment_versions, event_versions, message_versions, product_versions
WITH records AS (
  SELECT tbl, count(*) AS copies, arg_min(required IS NOT NULL, precedence) AS staged,
    count(required) > 0 AS ever_complete
  FROM (
    SELECT 'CUSTOMERS', customer_id, precedence, email FROM customer_versions
    UNION ALL SELECT 'ORDERS', order_id, precedence, customer_id FROM order_versions
    UNION ALL SELECT 'ORDER_ITEMS', order_item_id, precedence, order_id || product_id
        FROM item_versions
    UNION ALL SELECT 'TRANSACTIONS', transaction_id, precedence, customer_id FROM payment_versions
    UNION ALL SELECT 'CLICKSTREAM', event_id, precedence, event_timestamp::VARCHAR
        FROM event_versions
    UNION ALL SELECT 'CAMPAIGNS', campaign_response_id, precedence, customer_id || sent_at
      FROM message_versions
    UNION ALL SELECT 'PRODUCTS', product_id, precedence, product_name FROM product_versions
  ) loaded(tbl, id, precedence, required)
  GROUP BY tbl, id
)
SELECT 'raw_' || lower(tbl) AS relation, row_count AS raw_rows,
  (row_count - ifnull(sum(copies), 0))::BIGINT AS null_id_rows,
  ifnull(sum(copies - 1), 0)::BIGINT AS superseded_rows,
  count(*) FILTER (NOT staged) AS incomplete_rows, count(*) FILTER (staged) AS staged_rows,
  count(*) FILTER (ever_complete AND NOT staged) AS lost_records
FROM verify_raw_row_counts LEFT JOIN records USING (tbl)
GROUP BY tbl, row_count
