-- needs: stg_transactions
SELECT customer_id, count(*) AS total_transactions,
  sum(amount)::DECIMAL(22, 2) AS total_txn_amount, avg(amount) AS avg_txn_amount,
  max(amount) AS max_txn_amount, count(*) FILTER (is_failed) AS failed_txn_count,
  count(*) FILTER (is_chargeback) AS chargeback_count,
  count(*) FILTER (is_refunded) AS refund_count,
  count(*) FILTER (is_authorized) AS authorized_txn_count,
  count(*) FILTER (is_high_value) AS high_value_txn_count,
  avg(is_failed::INT) AS failed_txn_rate, avg(is_chargeback::INT) AS chargeback_rate,
  avg(is_refunded::INT) AS refund_rate,
  count(*) FILTER (is_failed AND recent) AS failed_txn_count_30d,
  count(DISTINCT card_bin) FILTER (recent) AS unique_cards_30d,
  count(DISTINCT device_id) FILTER (recent) AS unique_devices_30d,
  count(DISTINCT geo_country) FILTER (recent) AS unique_countries_30d,
  count(*) FILTER (is_night_transaction) AS night_txn_count,
  avg(is_night_transaction::INT) AS night_activity_ratio,
  count(*) FILTER (is_international) AS international_txn_count,
  max(transaction_date) AS last_transaction_date,
  mode(payment_method ORDER BY payment_method) AS preferred_payment_method
FROM (SELECT *, transaction_date >= '2025-06-01 06:00:00' AS recent FROM stg_transactions)
GROUP BY customer_id
