-- needs: dim_customers, customer_fraud_signals, customer_payment_features
SELECT *, international_txn_count > 0 AS has_international_txn,
  failed_txn_rate AS failed_txn_rate_norm, chargeback_rate AS chargeback_rate_norm,
  night_activity_ratio AS night_activity_norm,
  least(unique_cards_30d / 10, 1) AS card_velocity_norm,
  least(unique_devices_30d / 5, 1) AS device_velocity_norm,
  least(unique_countries_30d / 5, 1) AS geo_velocity_norm,
  least(rapid_repeat_txn_count / 10, 1) AS rapid_txn_norm,
  fraud_signal_count / 7 AS fraud_signal_norm,
  least(max_customers_per_device / 20, 1) AS device_sharing_norm,
  TIMESTAMP '2025-07-01 06:00:00' AS feature_created_at
FROM (
  SELECT customer_id, customer_sk, high_failure_rate_flag, has_chargeback_flag, multiple_cards_flag,
    ifnull(high_risk_device_flag, false) AS high_risk_device_flag,
    ifnull(geo_velocity_flag, false) AS geo_velocity_flag,
    ifnull(high_night_activity_flag, false) AS high_night_activity_flag,
    ifnull(rapid_txn_flag, false) AS rapid_txn_flag,
    ifnull(failed_txn_rate, 0) AS failed_txn_rate,
    ifnull(failed_txn_count_30d, 0) AS failed_txn_count_30d,
    ifnull(chargeback_rate, 0) AS chargeback_rate,
    ifnull(chargeback_count, 0) AS chargeback_count,
    ifnull(unique_cards_30d, 0) AS unique_cards_30d,
    ifnull(unique_devices_30d, 0) AS unique_devices_30d,
    ifnull(unique_countries_30d, 0) AS unique_countries_30d,
    ifnull(unique_countries_7d, 0) AS unique_countries_7d,
    ifnull(unique_cities_7d, 0) AS unique_cities_7d,
    ifnull(night_activity_ratio, 0) AS night_activity_ratio,
    ifnull(international_txn_count, 0) AS international_txn_count,
    ifnull(rapid_repeat_txn_count, 0) AS rapid_repeat_txn_count,
    ifnull(fraud_signal_count, 0) AS fraud_signal_count,
    ifnull(max_customers_per_device, 1) AS max_customers_per_device,
    ifnull(risk_tier, 'NORMAL') AS risk_tier
  FROM dim_customers
  LEFT JOIN customer_fraud_signals USING (customer_id)
  LEFT JOIN (SELECT customer_id, failed_txn_count_30d, chargeback_rate, unique_devices_30d,
    unique_countries_30d, international_txn_count
      FROM customer_payment_features) USING (customer_id))
