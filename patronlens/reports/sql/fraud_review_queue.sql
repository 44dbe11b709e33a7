-- needs: raised_flags
SELECT (row_number() OVER (ORDER BY fraud_signal_count DESC, amount_30d DESC, customer_id))::INT
  AS queue_position, *
FROM (
  SELECT customer_id, email, fraud_signal_count, risk_tier,
    (SELECT ifnull(sum(amount), 0)::DECIMAL(22, 2) FROM stg_transactions t
      WHERE t.customer_id = f.customer_id AND transaction_date >= '2025-06-01 06:00:00')
        AS amount_30d,
    list(flag ORDER BY flag) AS reasons
  FROM raised_flags f
  GROUP BY 1, 2, 3, 4)
QUALIFY queue_position <= 100
