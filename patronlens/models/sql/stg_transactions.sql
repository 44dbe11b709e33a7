-- needs: payment_versions
SELECT transaction_id, order_id, customer_id, transaction_date,
  transaction_date::DATE::TIMESTAMP AS transaction_date_day,
  strftime(transaction_date, '%H')::INT AS transaction_hour,
  strftime(transaction_date, '%w')::INT AS transaction_day_of_week,
  amount, currency, payment_method, card_bin, payment_status, failure_reason, device_id,
  device_type, ip_address, geo_country, geo_city, merchant_category, is_international,
  (payment_status = 'failed') IS TRUE AS is_failed,
  (payment_status = 'chargeback') IS TRUE AS is_chargeback,
  (payment_status = 'refunded') IS TRUE AS is_refunded,
  (payment_status = 'authorized') IS TRUE AS is_authorized,
  (transaction_hour < 6) IS TRUE AS is_night_transaction, amount > 300 AS is_high_value,
  _source_file, _loaded_at
FROM (SELECT DISTINCT ON (transaction_id) * FROM payment_versions ORDER BY precedence)
WHERE customer_id IS NOT NULL
