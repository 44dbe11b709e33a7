-- needs: event_versions
SELECT event_id, session_id, customer_id, anonymous_id,
  ifnull(nullif(customer_id, ''), anonymous_id) AS resolved_user_id,
  if(customer_id IS NOT NULL, 'authenticated', 'anonymous') AS identity_type,
  event_timestamp, event_timestamp::DATE::TIMESTAMP AS event_date,
  strftime(event_timestamp, '%H')::INT AS event_hour,
  strftime(event_timestamp, '%w')::INT AS event_day_of_week,
  strftime(event_timestamp, '%b') AS event_month,
  CASE
    WHEN event_hour BETWEEN 6 AND 11 THEN 'morning'
    WHEN event_hour BETWEEN 12 AND 17 THEN 'afternoon'
    WHEN event_hour BETWEEN 18 AND 22 THEN 'evening'
    ELSE 'night'
  END AS time_of_day,
  isodow(event_timestamp) > 5 AS is_weekend,
  event_type, page_url, product_id, category, search_term, device_type, channel, referrer,
  dwell_time_seconds,
  (event_type = 'product_view') IS TRUE AS is_product_view,
  (event_type = 'add_to_cart') IS TRUE AS is_add_to_cart,
  (event_type = 'purchase') IS TRUE AS is_purchase,
  (event_type = 'search') IS TRUE AS is_search,
  (event_type = 'checkout_start') IS TRUE AS is_checkout_start,
  _source_file, _loaded_at
FROM (SELECT DISTINCT ON (event_id) * FROM event_versions ORDER BY precedence)
WHERE event_timestamp IS NOT NULL
