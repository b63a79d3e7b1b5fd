-- ordered
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT CAST(hour(order_datetime) AS INTEGER) AS hour_of_day, count(*) AS orders_count FROM cur WHERE status = 'paid'
GROUP BY 1 ORDER BY orders_count DESC, hour_of_day
