WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT CAST(order_datetime AS DATE) AS order_date, count(*) AS orders_count FROM cur GROUP BY 1 HAVING count(*) > 3
