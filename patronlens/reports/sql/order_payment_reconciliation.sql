-- needs: stg_orders, stg_transactions
SELECT order_id,
  CASE WHEN due IS NULL THEN 'no_order' WHEN n IS NULL THEN 'unpaid'
    WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END AS finding,
  due::DECIMAL(22, 2) AS amount_due, ifnull(paid, 0)::DECIMAL(22, 2) AS amount_paid,
  ifnull(n, 0) AS payments, (amount_paid - amount_due)::DECIMAL(22, 2) AS difference
FROM (SELECT order_id,
  if(is_cancelled_or_returned, 0, net_revenue + tax_amount + shipping_amount) AS due
  FROM stg_orders)
FULL JOIN (SELECT order_id, sum(amount) AS paid, count(*) AS n FROM stg_transactions
  WHERE is_authorized AND order_id IS NOT NULL GROUP BY 1) USING (order_id)
WHERE difference IS DISTINCT FROM 0
