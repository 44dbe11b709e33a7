-- needs: stg_campaigns
SELECT customer_id, count(*) AS total_campaigns_received,
  count(opened_at) AS campaigns_opened,
  count(clicked_at) AS campaigns_clicked,
  count(converted_at) AS campaigns_converted,
  count(unsubscribed_at) AS campaigns_unsubscribed,
  avg(is_opened::INT) AS email_open_rate, avg(is_clicked::INT) AS email_click_rate,
  avg(is_converted::INT) AS email_conversion_rate,
  sum(conversion_amount)::DECIMAL(22, 2) AS total_campaign_revenue,
  mode(campaign_type ORDER BY campaign_type) AS preferred_campaign_type
FROM stg_campaigns
GROUP BY customer_id
