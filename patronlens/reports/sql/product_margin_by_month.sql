-- needs: valid_orders, stg_order_items, stg_products
SELECT *, (net_sales - cost)::DECIMAL(22, 2) AS gross_margin,
  if(net_sales > 0, 100 * gross_margin / net_sales, 0) AS margin_pct
FROM (
  SELECT date_trunc('month', order_date)::DATE AS month,
    if(product_name IS NULL, 'UNKNOWN', p.category) AS category,
    if(product_name IS NULL, 'UNKNOWN', p.price_band) AS price_band,
    count(*) AS lines, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
    sum(net_line_total)::DECIMAL(22, 2) AS net_sales,
    sum(quantity * ifnull(cost_price, 0))::DECIMAL(22, 2) AS cost
  FROM valid_orders JOIN stg_order_items USING (order_id)
  LEFT JOIN stg_products p USING (product_id)
  WHERE order_date IS NOT NULL
  GROUP BY 1, 2, 3)
