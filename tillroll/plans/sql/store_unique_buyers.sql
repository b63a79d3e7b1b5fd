WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT store_id, count(DISTINCT customer_id) AS unique_customers FROM cur
WHERE status = 'paid' AND customer_id IS NOT NULL GROUP BY store_id
