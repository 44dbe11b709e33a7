-- needs: stg_events
WITH viewed AS (
  SELECT session_id, min(event_timestamp) AS t1 FROM stg_events WHERE is_product_view GROUP BY 1
), carted AS (
  SELECT session_id, min(event_timestamp) AS t2 FROM stg_events JOIN viewed USING (session_id)
  WHERE is_add_to_cart AND event_timestamp >= t1 GROUP BY 1
), checked_out AS (
  SELECT session_id, min(event_timestamp) AS t3 FROM stg_events JOIN carted USING (session_id)
  WHERE is_checkout_start AND event_timestamp >= t2 GROUP BY 1
), purchased AS (
  SELECT session_id, min(event_timestamp) AS t4 FROM stg_events JOIN checked_out USING (session_id)
  WHERE is_purchase AND event_timestamp >= t3 GROUP BY 1
)
SELECT date_trunc('month', event_timestamp)::DATE AS month, device_type, count(*) AS sessions,
  count(t1) AS viewed, count(t2) AS carted, count(t3) AS checked_out, count(t4) AS purchased,
  count(t4) / count(*) AS conversion_rate
FROM (SELECT DISTINCT ON (session_id) * FROM stg_events ORDER BY event_timestamp, event_id)
LEFT JOIN viewed USING (session_id)
LEFT JOIN carted USING (session_id)
LEFT JOIN checked_out USING (session_id)
LEFT JOIN purchased USING (session_id)
WHERE session_id IS NOT NULL
GROUP BY 1, 2
