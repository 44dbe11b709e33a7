-- needs: stg_orders, dim_customers
SELECT md5(order_id) AS order_sk, o.* EXCLUDE (_source_file), customer_sk
FROM stg_orders o LEFT JOIN dim_customers USING (customer_id)
