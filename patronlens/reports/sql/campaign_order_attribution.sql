-- needs: valid_orders, stg_campaigns
SELECT DISTINCT ON (order_id) order_id, o.customer_id, net_revenue,
  count(clicked_at) OVER (PARTITION BY order_id) AS candidate_clicks,
  campaign_response_id, campaign_id, clicked_at
FROM valid_orders o
LEFT JOIN stg_campaigns m ON m.customer_id = o.customer_id
  AND clicked_at BETWEEN order_date - INTERVAL 168 HOUR AND order_date
WHERE order_date IS NOT NULL
ORDER BY clicked_at DESC, campaign_response_id
