-- needs: valid_orders, stg_order_items, stg_events
WITH bought AS (
  SELECT o.customer_id, i.category, count(DISTINCT order_id) AS orders_in_category,
    sum(net_line_total)::DECIMAL(22, 2) AS spend_in_category,
    sum(quantity)::BIGINT AS units_in_category,
    avg(unit_price) AS avg_unit_price_in_category,
    count(*) FILTER (i.is_discounted) AS discounted_items_in_category,
    (SELECT count(*) FROM stg_events e
      WHERE is_product_view AND e.customer_id = o.customer_id AND e.category = i.category)
      AS browse_count
  FROM valid_orders o JOIN stg_order_items i USING (order_id)
  WHERE i.category IS NOT NULL
  GROUP BY o.customer_id, i.category
), scored AS (
  SELECT * EXCLUDE (whole), if(whole > 0, spend_in_category / whole, 0) AS category_spend_share,
    least(browse_count, 50) / 50 AS browse_score,
    0.7 * category_spend_share + 0.3 * browse_score AS affinity_score
  FROM (SELECT *, sum(spend_in_category) OVER (PARTITION BY customer_id) AS whole FROM bought)
)
SELECT *, (row_number() OVER (PARTITION BY customer_id
  ORDER BY round(affinity_score, 9) DESC, category))::INT AS category_rank
FROM scored
