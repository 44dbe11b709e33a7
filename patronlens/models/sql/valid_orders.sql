-- needs: stg_orders
SELECT * FROM stg_orders WHERE NOT is_cancelled_or_returned
