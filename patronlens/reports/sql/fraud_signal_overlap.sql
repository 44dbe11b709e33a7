-- needs: raised_flags
WITH holders AS (
  SELECT flag, ifnull(list(customer_id) FILTER (customer_id IS NOT NULL), []) AS everyone,
    ifnull(list(customer_id) FILTER (risk_tier = 'HIGH'), []) AS high
  FROM unnest(['high_risk_device_flag', 'multiple_cards_flag', 'geo_velocity_flag',
    'rapid_txn_flag',
    'high_night_activity_flag', 'high_failure_rate_flag', 'has_chargeback_flag']) flags(flag)
  LEFT JOIN raised_flags USING (flag)
  GROUP BY flag
)
SELECT a.flag AS flag_a, b.flag AS flag_b, len(a.everyone) AS customers_a,
  len(b.everyone) AS customers_b, len(list_intersect(a.everyone, b.everyone)) AS customers_both,
  len(list_intersect(a.high, b.high)) AS high_risk_customers,
  customers_both * (SELECT count(*) FROM stg_customers) / nullif(customers_a * customers_b, 0)
    AS lift
FROM holders a JOIN holders b ON a.flag <= b.flag
