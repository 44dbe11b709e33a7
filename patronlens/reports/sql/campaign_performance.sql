-- needs: stg_campaigns
SELECT campaign_id, mode(m.campaign_type ORDER BY m.campaign_type) AS campaign_type,
  count(*) AS sent,
  count(DISTINCT customer_id) AS customers,
  count(opened_at) AS opened,
  count(clicked_at) AS clicked,
  count(converted_at) AS converted,
  count(unsubscribed_at) AS unsubscribed,
  avg(is_opened::INT) AS open_rate, avg(is_clicked::INT) AS click_rate,
  avg(is_converted::INT) AS conversion_rate, sum(conversion_amount)::DECIMAL(22, 2) AS revenue,
  median(hours_to_open) AS median_hours_to_open
FROM stg_campaigns m
GROUP BY campaign_id
