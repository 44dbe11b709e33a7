-- Every loaded catalog row, cleaned. Among the rows of one id, the lowest precedence wins.
SELECT
  lower(trim(COLUMNS(['product_id', 'category', 'subcategory', 'price_band']), ' ')),
  array_to_string([upper(word[1]) || word[2:] FOR word IN regexp_extract_all(
    lower(trim(COLUMNS(['product_name', 'brand']), ' ')),
    '(?s).*?([ \t\n\r!?@"^#$&~_,.:;+\-*%/|\\\[\](){}<>]|$)')], ''),
  ifnull(base_price, 0)::DECIMAL(10, 2) AS base_price,
  ifnull(cost_price, 0)::DECIMAL(10, 2) AS cost_price,
  is_active IS NOT FALSE AS is_active, created_at, _source_file, _loaded_at,
  row_number() OVER (ORDER BY r._loaded_at DESC NULLS FIRST, r.product_id DESC, r.product_name DESC,
    r.category DESC, r.subcategory DESC, r.brand DESC, r.base_price DESC, r.cost_price DESC,
    r.price_band DESC, r.is_active DESC, r.created_at DESC, r._source_file DESC) AS precedence
FROM raw_products r
WHERE r.product_id IS NOT NULL
