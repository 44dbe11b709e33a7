-- needs: item_versions
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_amount, line_total,
  (unit_price::DECIMAL(22, 2) * quantity)::DECIMAL(22, 2) AS gross_line_total,
  line_total - discount_amount AS net_line_total, discount_amount > 0 AS is_discounted,
  quantity > 3 AS is_bulk_purchase, category, _source_file, _loaded_at
FROM (SELECT DISTINCT ON (order_item_id) * FROM item_versions ORDER BY precedence)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
