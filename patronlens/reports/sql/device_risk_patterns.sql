-- needs: device_sharing_30d
SELECT (2 ** floor(log2(customers_per_device)))::BIGINT AS fewest_customers,
  2 * fewest_customers - 1 AS most_customers, count(DISTINCT device_id) AS devices,
  count(DISTINCT device_id) FILTER (is_high_risk) AS flagged_devices, count(*) AS payments,
  sum(amount)::DECIMAL(22, 2) AS amount, avg(is_failed::INT) AS failure_rate,
  avg(is_chargeback::INT) AS chargeback_rate, avg(is_night_transaction::INT) AS night_rate
FROM stg_transactions JOIN device_sharing_30d USING (device_id)
WHERE transaction_date >= '2025-06-01 06:00:00'
GROUP BY fewest_customers
