-- Every loaded order row, cleaned. Among the rows of one id, the lowest precedence wins.
SELECT
  lower(trim(COLUMNS(['order_id', 'customer_id', 'order_status', 'payment_method', 'channel']),
    ' ')),
  ifnull(total_amount, 0)::DECIMAL(12, 2) AS total_amount,
  ifnull(discount_amount, 0)::DECIMAL(12, 2) AS discount_amount,
  ifnull(tax_amount, 0)::DECIMAL(12, 2) AS tax_amount,
  ifnull(shipping_amount, 0)::DECIMAL(12, 2) AS shipping_amount,
  order_date, trim(promo_code, ' ') AS promo_code,
  array_to_string([upper(word[1]) || word[2:] FOR word IN regexp_extract_all(
    lower(trim(shipping_address_city, ' ')),
    '(?s).*?([ \t\n\r!?@"^#$&~_,.:;+\-*%/|\\\[\](){}<>]|$)')], '') AS shipping_city,
  upper(trim(shipping_address_state, ' ')) AS shipping_state,
  upper(trim(shipping_address_country, ' ')) AS shipping_country,
  _source_file, _loaded_at,
  row_number() OVER (ORDER BY r._loaded_at DESC NULLS FIRST, r.order_id DESC, r.customer_id DESC,
    r.order_date DESC, r.order_status DESC, r.total_amount DESC, r.discount_amount DESC,
    r.tax_amount DESC, r.shipping_amount DESC, r.payment_method DESC, r.channel DESC,
    r.promo_code DESC, r.shipping_address_city DESC, r.shipping_address_state DESC,
    r.shipping_address_country DESC, r._source_file DESC) AS precedence
FROM raw_orders r
WHERE r.order_id IS NOT NULL
