-- needs: payment_versions
SELECT device_id, window_end, count(DISTINCT customer_id) AS customers,
  count(DISTINCT transaction_id) AS transactions
FROM (
  SELECT device_id, customer_id, transaction_id,
    (transaction_date::DATE + unnest(generate_series(1, 30))::INT)::TIMESTAMP AS window_end
  FROM payment_versions)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY 1, 2
HAVING customers > 5
