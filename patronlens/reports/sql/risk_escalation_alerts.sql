-- needs: daily_customers, payment_versions
WITH runs AS (
  FROM generate_series(TIMESTAMP '2025-06-01 06:00:00', TIMESTAMP '2025-07-01 06:00:00',
    INTERVAL 1 DAY) days(run_at)
), payments AS (
  SELECT *, transaction_date >= run_at - INTERVAL 30 DAY AS in_30d,
    transaction_date >= run_at - INTERVAL 7 DAY AS in_7d,
    lag(transaction_date) OVER (PARTITION BY run_at, customer_id, in_30d ORDER BY transaction_date)
      AS before
  FROM (SELECT DISTINCT ON (run_at, transaction_id) * FROM runs
    JOIN payment_versions ON ifnull(_loaded_at, '-infinity') <= run_at ORDER BY precedence)
  WHERE customer_id IS NOT NULL
), devices AS (
  SELECT run_at, device_id, count(DISTINCT customer_id) AS customers
  FROM payments
  WHERE in_30d
  GROUP BY 1, 2
), flagged AS (
  SELECT run_at, customer_id, list_filter([
    if(max(customers) > 5, 'high_risk_device_flag', NULL),
    if(count(DISTINCT card_bin) FILTER (in_30d) > 3, 'multiple_cards_flag', NULL),
    if(count(DISTINCT geo_country) FILTER (in_7d) > 2, 'geo_velocity_flag', NULL),
    if(count(*) FILTER (in_30d AND date_diff('second', before, transaction_date) < 60) > 2,
      'rapid_txn_flag', NULL),
    if(count(*) FILTER (hour(transaction_date) <= 5) / count(*) > 0.7,
      'high_night_activity_flag', NULL),
    if(count(*) FILTER (payment_status = 'failed') / count(*) > 0.3,
      'high_failure_rate_flag', NULL),
    if(bool_or(payment_status = 'chargeback'), 'has_chargeback_flag', NULL)
  ], lambda flag: flag IS NOT NULL) AS flags
  FROM payments
  LEFT JOIN devices USING (run_at, device_id)
  SEMI JOIN daily_customers USING (run_at, customer_id)
  GROUP BY 1, 2
), graded AS (
  SELECT *,
    CASE
      WHEN len(flags) >= 4 THEN 'HIGH'
      WHEN len(flags) >= 2 THEN 'MEDIUM'
      WHEN len(flags) = 1 THEN 'LOW'
      ELSE 'NORMAL'
    END::ENUM('NORMAL', 'LOW', 'MEDIUM', 'HIGH') AS tier
  FROM flagged
)
SELECT today.run_at::DATE AS alert_date, today.customer_id,
  ifnull(yesterday.tier::VARCHAR, 'NORMAL') AS previous_risk_tier,
  today.tier::VARCHAR AS risk_tier, len(today.flags)::INT AS fraud_signal_count,
  list_sort(list_filter(today.flags, lambda flag: flag NOT IN ifnull(yesterday.flags, [])))
    AS new_flags
FROM graded today
LEFT JOIN graded yesterday
  ON yesterday.customer_id = today.customer_id AND yesterday.run_at + INTERVAL 1 DAY = today.run_at
WHERE today.run_at > '2025-06-01 06:00:00'
  AND ifnull(today.tier > yesterday.tier, today.tier != 'NORMAL')
