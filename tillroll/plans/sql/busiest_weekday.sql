WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
c AS (SELECT dayname(order_datetime) AS day_name, count(*) AS orders_count FROM cur WHERE status = 'paid' GROUP BY 1)
SELECT day_name, orders_count FROM c WHERE orders_count = (SELECT max(orders_count) FROM c)
