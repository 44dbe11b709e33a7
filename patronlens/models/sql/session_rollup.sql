-- needs: stg_events
SELECT customer_id, session_id, min(event_timestamp) AS session_start,
  max(event_timestamp) AS session_end,
  date_diff('second', session_start, session_end) AS session_duration_seconds,
  count(*) AS events_in_session, count(*) FILTER (is_product_view) AS product_views,
  count(*) FILTER (is_add_to_cart) AS add_to_cart_events,
  count(*) FILTER (is_purchase) AS purchase_events, count(*) FILTER (is_search) AS search_events,
  count(*) FILTER (is_checkout_start) AS checkout_starts,
  sum(dwell_time_seconds)::BIGINT AS total_dwell_seconds,
  mode(e.device_type ORDER BY e.device_type) AS device_type,
  mode(e.channel ORDER BY e.channel) AS channel, mode(category ORDER BY category) AS top_category,
  min(event_hour) AS session_start_hour, bool_or(is_weekend) AS is_weekend_session,
  mode(e.time_of_day ORDER BY e.time_of_day) AS time_of_day,
  bool_or(is_add_to_cart) AND NOT bool_or(is_purchase) AS is_cart_abandoned
FROM stg_events e
WHERE customer_id IS NOT NULL
GROUP BY customer_id, session_id
