WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1)
SELECT o.store_id, s.store_name, CAST(sum(l.quantity * l.list_price * (1 - l.discount)) AS DECIMAL(38,4)) AS total_revenue
FROM lines l JOIN cur o ON o.order_id = l.order_id JOIN shops s ON s.store_id = o.store_id GROUP BY 1, 2
