-- needs: payment_gaps
SELECT transaction_id, customer_id, transaction_date, previous_transaction_id, gap_seconds
FROM payment_gaps
WHERE gap_seconds < 60
