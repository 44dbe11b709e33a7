-- needs: order_versions, payment_versions
SELECT o.order_id, order_date, count(DISTINCT p.transaction_id) AS payments,
  first(p.transaction_id ORDER BY transaction_date, p.transaction_id) AS transaction_id,
  min(transaction_date) AS paid_at
FROM order_versions o
LEFT JOIN payment_versions p ON p.order_id = o.order_id AND payment_status = 'authorized'
  AND transaction_date BETWEEN order_date AND order_date + INTERVAL 1 HOUR
WHERE order_date IS NOT NULL
GROUP BY 1, 2
