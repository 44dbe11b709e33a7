-- needs: stg_campaigns, dim_customers
SELECT md5(campaign_response_id) AS campaign_response_sk, m.* EXCLUDE (_source_file), customer_sk
FROM stg_campaigns m LEFT JOIN dim_customers USING (customer_id)
