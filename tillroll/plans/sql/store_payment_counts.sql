WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT store_id, payment_method, count(*) FILTER (WHERE status = 'paid') AS paid_orders_count FROM cur GROUP BY 1, 2
