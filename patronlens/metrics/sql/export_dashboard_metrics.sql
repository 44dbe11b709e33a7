-- needs: headline_metrics
SELECT metric, NULL::VARCHAR AS label, value FROM headline_metrics
UNION ALL
SELECT replace(metric, '_customer_count', '') || '_by_' || dimension AS list_name, label, value
FROM dashboard_figures
WHERE if(metric IN ('active_customers', 'high_risk_customer_count'), value > 0, value IS NOT NULL)
  AND list_name IN (
    'total_customers_by_loyalty_tier', 'active_customers_by_age_band', 'high_risk_by_loyalty_tier',
    'total_revenue_by_loyalty_tier', 'revenue_last_30d_by_age_band',
    'avg_order_value_by_loyalty_tier',
    'churn_rate_by_acquisition_channel', 'avg_recency_days_by_loyalty_tier',
    'avg_churn_risk_score_by_loyalty_tier', 'avg_personalization_score_by_age_band',
    'avg_email_open_rate_by_loyalty_tier', 'avg_email_click_rate_by_loyalty_tier')
