-- Every loaded payment row, cleaned. Among the rows of one id, the lowest precedence wins.
SELECT
  lower(trim(COLUMNS(['transaction_id', 'order_id', 'customer_id', 'payment_method',
    'payment_status', 'device_id', 'device_type', 'merchant_category']), ' ')),
  upper(trim(COLUMNS(['currency', 'geo_country']), ' ')),
  trim(COLUMNS(['card_bin', 'failure_reason', 'ip_address']), ' '),
  array_to_string([upper(word[1]) || word[2:] FOR word IN regexp_extract_all(
    lower(trim(geo_city, ' ')),
    '(?s).*?([ \t\n\r!?@"^#$&~_,.:;+\-*%/|\\\[\](){}<>]|$)')], '') AS geo_city,
  transaction_date, ifnull(amount, 0)::DECIMAL(12, 2) AS amount,
  is_international IS TRUE AS is_international, _source_file, _loaded_at,
  row_number() OVER (ORDER BY r._loaded_at DESC NULLS FIRST, r.transaction_id DESC, r.order_id DESC,
    r.customer_id DESC, r.transaction_date DESC, r.amount DESC, r.currency DESC,
    r.payment_method DESC, r.card_bin DESC, r.payment_status DESC, r.failure_reason DESC,
    r.device_id DESC, r.device_type DESC, r.ip_address DESC, r.geo_country DESC, r.geo_city DESC,
    r.merchant_category DESC, r.is_international DESC, r._source_file DESC) AS precedence
FROM raw_transactions r
WHERE r.transaction_id IS NOT NULL
