-- needs: stg_transactions
SELECT transaction_id, customer_id, order_id, transaction_date, amount, payment_status, device_id,
  is_failed, is_chargeback, _loaded_at
FROM stg_transactions
