-- needs: valid_orders, stg_order_items
SELECT *, (SELECT greatest(count(*), 1) FROM stg_order_items i WHERE i.order_id = o.order_id) AS w
FROM valid_orders o
