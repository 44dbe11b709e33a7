-- needs: stg_transactions
-- Each dated payment with the same customer's previous one.
SELECT *, lag(transaction_id) OVER in_order AS previous_transaction_id,
  date_diff('second', lag(transaction_date) OVER in_order, transaction_date) AS gap_seconds
FROM stg_transactions
WHERE transaction_date IS NOT NULL
WINDOW in_order AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id)
