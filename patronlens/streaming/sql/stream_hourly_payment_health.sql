-- needs: payment_versions
SELECT date_trunc('hour', transaction_date) AS hour_start, geo_country,
  count(DISTINCT transaction_id) AS transactions,
  count(DISTINCT transaction_id) FILTER (payment_status = 'failed') AS failed,
  count(DISTINCT transaction_id) FILTER (payment_status = 'chargeback') AS chargebacks,
  failed / transactions AS failure_rate, transactions >= 10 AND failure_rate > 0.3 AS alert
FROM payment_versions
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2
