-- needs: stg_transactions
SELECT device_id, count(DISTINCT customer_id) AS customers_per_device, count(*) AS txns_per_device,
  customers_per_device > 5 AS is_high_risk
FROM stg_transactions
WHERE device_id IS NOT NULL AND transaction_date >= '2025-06-01 06:00:00'
GROUP BY device_id
