-- needs: session_rollup
SELECT customer_id, count(session_id) AS total_sessions,
  count(session_id) FILTER (session_start >= '2025-06-01') AS sessions_last_30d,
  count(session_id) FILTER (session_start >= '2025-06-24') AS sessions_last_7d,
  avg(session_duration_seconds) AS avg_session_duration_seconds,
  max(session_duration_seconds) AS max_session_duration_seconds,
  avg(events_in_session) AS avg_events_per_session,
  avg(product_views) AS avg_product_views_per_session,
  sum(product_views)::BIGINT AS total_product_views, sum(search_events)::BIGINT AS total_searches,
  sum(add_to_cart_events)::BIGINT AS total_add_to_cart,
  avg(total_dwell_seconds) AS avg_dwell_seconds_per_session,
  count(*) FILTER (is_cart_abandoned) AS total_cart_abandons,
  if(total_sessions = 0, 0, total_cart_abandons / total_sessions) AS cart_abandon_rate,
  sum(purchase_events)::BIGINT AS total_purchases_from_sessions,
  if(total_add_to_cart = 0, 0, total_purchases_from_sessions / total_add_to_cart)
    AS cart_to_purchase_rate,
  mode(device_type ORDER BY device_type) AS preferred_device,
  mode(channel ORDER BY channel) AS preferred_channel,
  mode(time_of_day ORDER BY time_of_day) AS time_of_day_preference,
  if(avg(is_weekend_session::INT) > 0.5, 'weekend', 'weekday') AS weekday_preference,
  mode(top_category ORDER BY top_category) AS most_browsed_category,
  max(session_start) AS last_session_date,
  (DATE '2025-07-01' - last_session_date::DATE)::INT AS days_since_last_session
FROM session_rollup
GROUP BY customer_id
