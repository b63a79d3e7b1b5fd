SELECT order_id, customer_id, store_id, staff_id, order_datetime, 'paid' AS status, 'card' AS payment_method
FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
