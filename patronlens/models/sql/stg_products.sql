-- needs: product_versions
-- The percentage is rounded in whole cents, so that no floating-point error can tip it.
SELECT product_id, product_name, category, subcategory, brand, base_price, cost_price,
  base_price - cost_price AS gross_margin,
  if(base_price > 0, 0.01 * sign(gross_margin)
    * ((20000 * abs(100 * gross_margin)::BIGINT + (100 * base_price)::BIGINT)
      // (200 * base_price)::BIGINT), 0)::DECIMAL(22, 2) AS margin_pct,
  price_band,
  CASE price_band WHEN 'luxury' THEN 4 WHEN 'premium' THEN 3 WHEN 'mid' THEN 2 ELSE 1 END
    AS price_band_rank,
  is_active, created_at, _source_file, _loaded_at
FROM (SELECT DISTINCT ON (product_id) * FROM product_versions ORDER BY precedence)
WHERE product_name IS NOT NULL
