-- needs: device_sharing_30d
WITH payments AS (
  SELECT *, transaction_date >= '2025-06-01 06:00:00' AS in_30d,
    transaction_date >= '2025-06-24 06:00:00' AS in_7d,
    lag(transaction_date) OVER (PARTITION BY customer_id, in_30d ORDER BY transaction_date)
      AS before
  FROM stg_transactions LEFT JOIN device_sharing_30d USING (device_id)
), flags AS (
  SELECT customer_id,
    ifnull(max(customers_per_device), 1) AS max_customers_per_device,
    max_customers_per_device > 5 AS high_risk_device_flag,
    count(DISTINCT card_bin) FILTER (in_30d) AS unique_cards_30d,
    unique_cards_30d > 3 AS multiple_cards_flag,
    count(DISTINCT geo_country) FILTER (in_7d) AS unique_countries_7d,
    count(DISTINCT geo_city) FILTER (in_7d) AS unique_cities_7d,
    unique_countries_7d > 2 AS geo_velocity_flag,
    count(*) FILTER (in_30d AND date_diff('second', before, transaction_date) < 60)
      AS rapid_repeat_txn_count,
    rapid_repeat_txn_count > 2 AS rapid_txn_flag,
    count(*) FILTER (is_night_transaction) / count(*) AS night_activity_ratio,
    night_activity_ratio > 0.7 AS high_night_activity_flag,
    count(*) FILTER (is_failed) / count(*) AS failed_txn_rate,
    failed_txn_rate > 0.3 AS high_failure_rate_flag,
    count(*) FILTER (is_chargeback) AS chargeback_count,
    bool_or(is_chargeback) AS has_chargeback_flag
  FROM payments
  GROUP BY customer_id
)
SELECT *,
  high_risk_device_flag::INT + multiple_cards_flag::INT + geo_velocity_flag::INT
    + rapid_txn_flag::INT + high_night_activity_flag::INT + high_failure_rate_flag::INT
    + has_chargeback_flag::INT AS fraud_signal_count,
  CASE
    WHEN fraud_signal_count >= 4 THEN 'HIGH'
    WHEN fraud_signal_count >= 2 THEN 'MEDIUM'
    WHEN fraud_signal_count = 1 THEN 'LOW'
    ELSE 'NORMAL'
  END AS risk_tier
FROM flags
