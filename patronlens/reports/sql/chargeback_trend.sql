-- needs: stg_transactions
WITH calendar AS (
  SELECT DISTINCT payment_method,
    unnest(generate_series(DATE '2024-07-01', DATE '2025-07-01', INTERVAL 1 DAY))::DATE AS date_day
  FROM (SELECT DISTINCT payment_method FROM stg_transactions WHERE transaction_date IS NOT NULL)
)
SELECT date_day, c.payment_method,
  count(*) FILTER (transaction_date_day = date_day) AS transactions,
  count(*) FILTER (transaction_date_day = date_day AND is_chargeback) AS chargebacks,
  sum(if(transaction_date_day = date_day AND is_chargeback, amount, 0))::DECIMAL(22, 2)
    AS chargeback_amount,
  count(transaction_id) AS transactions_30d, count(*) FILTER (is_chargeback) AS chargebacks_30d,
  avg(is_chargeback::INT) AS chargeback_rate_30d
FROM calendar c
LEFT JOIN stg_transactions t ON t.payment_method IS NOT DISTINCT FROM c.payment_method
  AND transaction_date::DATE BETWEEN date_day - 29 AND date_day
GROUP BY date_day, c.payment_method
