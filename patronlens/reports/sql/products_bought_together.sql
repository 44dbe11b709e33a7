-- needs: valid_orders, stg_order_items
WITH baskets AS (
  SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS support
  FROM valid_orders JOIN stg_order_items USING (order_id)
  GROUP BY order_id, product_id
)
SELECT a.product_id,
  (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT AS rank,
  b.product_id AS companion_id, count(*) AS orders_together, count(*) / a.support AS confidence,
  confidence * (SELECT count(DISTINCT order_id) FROM baskets) / b.support AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id != b.product_id
GROUP BY a.product_id, a.support, b.product_id, b.support
QUALIFY rank <= 5
