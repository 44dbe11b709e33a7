-- needs: delivered_csv_lines, stg_orders
WITH together AS (
  FROM raw_orders
  UNION ALL
  SELECT fields[1], fields[2], fields[3]::TIMESTAMP, fields[4], fields[5]::DECIMAL(12, 2),
    fields[6]::DECIMAL(12, 2), fields[7]::DECIMAL(12, 2), fields[8]::DECIMAL(12, 2), fields[9],
    fields[10], fields[11], fields[12], fields[13], fields[14], file_path, arrived_at
  FROM delivered_csv_lines
  WHERE feed = 'orders' AND good
), newest AS (
  SELECT DISTINCT ON (id) lower(trim(order_id, ' ')) AS id, *
  FROM together
  ORDER BY _loaded_at DESC NULLS FIRST, order_id DESC, customer_id DESC, order_date DESC,
    order_status DESC, total_amount DESC, discount_amount DESC, tax_amount DESC,
    shipping_amount DESC, payment_method DESC, channel DESC, promo_code DESC,
    shipping_address_city DESC, shipping_address_state DESC, shipping_address_country DESC,
    _source_file DESC
)
SELECT id AS order_id, lower(trim(n.customer_id, ' ')) AS customer_id, n.order_date,
  lower(trim(n.order_status, ' ')) AS order_status,
  (ifnull(n.total_amount, 0) - ifnull(n.discount_amount, 0))::DECIMAL(13, 2) AS net_revenue,
  n._loaded_at,
  CASE WHEN s.order_id IS NULL THEN 'inserted'
    WHEN (n._loaded_at, n._source_file) IS DISTINCT
      FROM (s._loaded_at, s._source_file) THEN 'updated'
    ELSE 'kept' END AS change
FROM newest n LEFT JOIN stg_orders s ON s.order_id = id
WHERE id IS NOT NULL AND n.customer_id IS NOT NULL
