-- needs: dim_customers, score_customer_value, score_churn_risk, score_personalization
-- needs: customer_top_categories, customer_fraud_signals
SELECT customer_sk, customer_id, full_name, email, age_band, gender, region, city, state,
  acquisition_channel, loyalty_tier, loyalty_tier_rank, tenure_days, tenure_band, signup_date,
  is_active,

  -- Orders
  first_order_date, last_order_date, buying.preferred_channel, buying.preferred_payment_method,
  ifnull(recency_days, 999) AS recency_days,
  ifnull(total_orders, 0) AS total_orders,
  ifnull(total_revenue, 0) AS total_revenue,
  ifnull(avg_order_value, 0) AS avg_order_value,
  ifnull(max_order_value, 0) AS max_order_value,
  ifnull(orders_last_90d, 0) AS orders_last_90d,
  ifnull(orders_last_30d, 0) AS orders_last_30d,
  ifnull(revenue_last_90d, 0) AS revenue_last_90d,
  ifnull(revenue_last_30d, 0) AS revenue_last_30d,
  ifnull(discount_ratio, 0) AS discount_ratio,
  ifnull(return_rate, 0) AS return_rate,
  ifnull(returned_orders, 0) AS returned_orders,
  ifnull(promo_orders, 0) AS promo_orders,
  ifnull(weekend_order_ratio, 0) AS weekend_order_ratio,
  ifnull(buying.distinct_categories_purchased, 0) AS distinct_categories_purchased,

  -- Sessions
  preferred_device, time_of_day_preference, weekday_preference, most_browsed_category,
  last_session_date,
  ifnull(days_since_last_session, 999) AS days_since_last_session,
  ifnull(total_sessions, 0) AS total_sessions,
  ifnull(sessions_last_30d, 0) AS sessions_last_30d,
  ifnull(sessions_last_7d, 0) AS sessions_last_7d,
  ifnull(avg_session_duration_seconds, 0) AS avg_session_duration_seconds,
  ifnull(avg_product_views_per_session, 0) AS avg_product_views_per_session,
  ifnull(total_product_views, 0) AS total_product_views,
  ifnull(total_searches, 0) AS total_searches,
  ifnull(cart_abandon_rate, 0) AS cart_abandon_rate,
  ifnull(cart_to_purchase_rate, 0) AS cart_to_purchase_rate,

  -- Categories
  top_category_1, top_category_2, top_category_3,
  ifnull(categories.distinct_categories_purchased, 0) AS distinct_categories_browsed,
  ifnull(top_category_1_score, 0) AS top_category_1_score,
  ifnull(top_category_2_score, 0) AS top_category_2_score,
  ifnull(category_entropy, 0) AS category_entropy,
  ifnull(overall_discount_item_ratio, 0) AS overall_discount_item_ratio,
  ifnull(avg_price_point, 0) AS avg_price_point,

  -- Campaigns
  preferred_campaign_type,
  ifnull(total_campaigns_received, 0) AS total_campaigns_received,
  ifnull(campaigns_opened, 0) AS campaigns_opened,
  ifnull(campaigns_clicked, 0) AS campaigns_clicked,
  ifnull(campaigns_converted, 0) AS campaigns_converted,
  ifnull(email_open_rate, 0) AS email_open_rate,
  ifnull(email_click_rate, 0) AS email_click_rate,
  ifnull(email_conversion_rate, 0) AS email_conversion_rate,
  ifnull(total_campaign_revenue, 0) AS total_campaign_revenue,

  -- Payments
  paying.preferred_payment_method AS preferred_payment_method_txn,
  ifnull(total_transactions, 0) AS total_transactions,
  ifnull(total_txn_amount, 0) AS total_txn_amount,
  ifnull(avg_txn_amount, 0) AS avg_txn_amount,
  ifnull(paying.failed_txn_rate, 0) AS failed_txn_rate,
  ifnull(chargeback_rate, 0) AS chargeback_rate,
  ifnull(paying.chargeback_count, 0) AS chargeback_count,
  ifnull(refund_count, 0) AS refund_count,
  ifnull(refund_rate, 0) AS refund_rate,
  ifnull(failed_txn_count_30d, 0) AS failed_txn_count_30d,
  ifnull(paying.unique_cards_30d, 0) AS unique_cards_30d,
  ifnull(unique_devices_30d, 0) AS unique_devices_30d,
  ifnull(unique_countries_30d, 0) AS unique_countries_30d,
  ifnull(paying.night_activity_ratio, 0) AS night_activity_ratio,
  ifnull(international_txn_count, 0) AS international_txn_count,

  -- Fraud
  ifnull(fraud_signal_count, 0) AS fraud_signal_count,
  ifnull(risk_tier, 'NORMAL') AS risk_tier,
  ifnull(high_risk_device_flag, false) AS high_risk_device_flag,
  ifnull(multiple_cards_flag, false) AS multiple_cards_flag,
  ifnull(geo_velocity_flag, false) AS geo_velocity_flag,
  ifnull(rapid_txn_flag, false) AS rapid_txn_flag,
  ifnull(has_chargeback_flag, false) AS has_chargeback_flag,
  ifnull(high_failure_rate_flag, false) AS high_failure_rate_flag,
  ifnull(high_night_activity_flag, false) AS high_night_activity_flag,

  customer_value_score, churn_risk_score, personalization_score,
  TIMESTAMP '2025-07-01 06:00:00' AS refreshed_at
FROM dim_customers
JOIN (SELECT customer_id, customer_value_score FROM score_customer_value) USING (customer_id)
JOIN (SELECT customer_id, churn_risk_score FROM score_churn_risk) USING (customer_id)
JOIN (SELECT customer_id, personalization_score FROM score_personalization) USING (customer_id)
LEFT JOIN customer_order_features buying USING (customer_id)
LEFT JOIN customer_session_features USING (customer_id)
LEFT JOIN customer_top_categories categories USING (customer_id)
LEFT JOIN customer_campaign_engagement USING (customer_id)
LEFT JOIN customer_payment_features paying USING (customer_id)
LEFT JOIN customer_fraud_signals USING (customer_id)
