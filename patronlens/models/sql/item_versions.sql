-- Every loaded order line, cleaned. Among the rows of one id, the lowest precedence wins.
SELECT
  lower(trim(COLUMNS(['order_item_id', 'order_id', 'product_id', 'category']), ' ')),
  ifnull(quantity, 0) AS quantity,
  ifnull(COLUMNS(['unit_price', 'discount_amount']), 0)::DECIMAL(10, 2),
  ifnull(line_total, 0)::DECIMAL(12, 2) AS line_total, _source_file, _loaded_at,
  row_number() OVER (ORDER BY r._loaded_at DESC NULLS FIRST, r.order_item_id DESC, r.order_id DESC,
    r.product_id DESC, r.quantity DESC, r.unit_price DESC, r.discount_amount DESC,
    r.line_total DESC, r.category DESC, r._source_file DESC) AS precedence
FROM raw_order_items r
WHERE r.order_item_id IS NOT NULL
