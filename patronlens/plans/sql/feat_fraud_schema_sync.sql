-- needs: payment_versions
WITH runs(run_at) AS (VALUES (TIMESTAMP '2025-06-01 06:00:00'), (TIMESTAMP '2025-07-01 06:00:00')),
payments_then AS (
  FROM (SELECT DISTINCT ON (run_at, transaction_id) *
    FROM runs JOIN payment_versions ON ifnull(_loaded_at, '-infinity') <= run_at
    ORDER BY precedence)
  WHERE customer_id IS NOT NULL
)
SELECT DISTINCT ON (customer_id) customer_id, count(*) AS total_transactions,
  count(*) FILTER (payment_status = 'failed') / count(*) AS failed_txn_rate,
  if(month(run_at) = 7, count(*) FILTER (payment_status = 'chargeback') / count(*), NULL)
    AS chargeback_rate,
  run_at AS feature_created_at
FROM payments_then
GROUP BY run_at, customer_id
HAVING month(run_at) = 6
  OR max(_loaded_at) > (SELECT max(p.run_at) FROM payments_then p WHERE month(p.run_at) = 6)
ORDER BY run_at DESC
