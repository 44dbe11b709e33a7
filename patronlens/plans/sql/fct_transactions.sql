-- needs: stg_transactions, dim_customers
SELECT md5(transaction_id) AS transaction_sk, t.* EXCLUDE (_source_file), customer_sk
FROM stg_transactions t LEFT JOIN dim_customers USING (customer_id)
