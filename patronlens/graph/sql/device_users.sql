-- needs: stg_transactions
-- Who has used which device, for the devices with more than one customer.
SELECT customer_id, device_id
FROM stg_transactions
WHERE device_id != ''
GROUP BY customer_id, device_id
QUALIFY count(*) OVER (PARTITION BY device_id) > 1
