-- needs: event_versions
SELECT customer_id, session_id, min(event_timestamp) AS session_start,
  max(event_timestamp) AS session_end, count(DISTINCT event_id) AS events,
  count(DISTINCT event_id) FILTER (event_type = 'add_to_cart') AS cart_adds,
  list_sort(list_distinct(list(product_id) FILTER (event_type = 'add_to_cart'))) AS products
FROM event_versions
WHERE customer_id IS NOT NULL AND session_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1, 2
HAVING cart_adds > 0 AND count(*) FILTER (event_type = 'purchase') = 0
