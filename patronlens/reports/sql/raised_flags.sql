-- needs: stg_customers, customer_fraud_signals
-- One row per staged customer and fraud flag that the customer has raised.
SELECT customer_id, email, fraud_signal_count, risk_tier, flag
FROM (
  UNPIVOT customer_fraud_signals
  ON high_risk_device_flag, multiple_cards_flag, geo_velocity_flag, rapid_txn_flag,
    high_night_activity_flag, high_failure_rate_flag, has_chargeback_flag
  INTO NAME flag VALUE raised)
JOIN stg_customers USING (customer_id)
WHERE raised
