-- needs: payment_gaps
SELECT transaction_id, customer_id, transaction_date,
  count(DISTINCT card_bin) OVER (PARTITION BY customer_id ORDER BY transaction_date
    RANGE INTERVAL 30 DAY PRECEDING) AS cards_30d,
  count(DISTINCT geo_country) OVER (PARTITION BY customer_id ORDER BY transaction_date
    RANGE INTERVAL 7 DAY PRECEDING) AS countries_7d,
  if(device_id IS NULL, NULL, count(DISTINCT customer_id) OVER (PARTITION BY device_id
    ORDER BY transaction_date RANGE INTERVAL 30 DAY PRECEDING)) AS device_customers_30d,
  gap_seconds AS seconds_since_previous,
  list_sum([cards_30d > 3, countries_7d > 2, device_customers_30d > 5, gap_seconds < 60,
    is_night_transaction, is_high_value]::INT[])::INT AS signal_count
FROM payment_gaps
