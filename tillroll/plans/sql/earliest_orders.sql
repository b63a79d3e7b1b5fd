-- ordered
SELECT order_id, order_datetime FROM (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
) ORDER BY order_datetime, order_id LIMIT 5
