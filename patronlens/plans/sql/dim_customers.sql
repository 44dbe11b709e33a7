-- needs: stg_customers
SELECT md5(customer_id) AS customer_sk, customer_id, first_name, last_name,
  printf('%s %s', first_name, last_name) AS full_name,
  * EXCLUDE (customer_id, first_name, last_name,
    _source_file) RENAME (_loaded_at AS last_updated_at)
FROM stg_customers
