-- needs: activation_feed
SELECT event_id, customer_id, min(event_timestamp) AS event_timestamp,
  feed_date IS NOT NULL AS is_known,
  ifnull(f.recommended_offer_type, 'new_arrival') AS recommended_offer_type,
  ifnull(f.recommended_channel, 'email') AS recommended_channel
FROM event_versions LEFT JOIN activation_feed f USING (customer_id)
WHERE event_type = 'add_to_cart' AND customer_id != '' AND event_timestamp IS NOT NULL
GROUP BY ALL
