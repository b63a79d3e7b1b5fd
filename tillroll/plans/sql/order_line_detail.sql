-- ordered
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1)
SELECT o.order_id, l.line_no, o.order_datetime, s.store_name, p.product_name, l.quantity,
       CAST(l.quantity * p.list_price AS DECIMAL(38,2)) AS line_total
FROM cur o LEFT JOIN lines l ON l.order_id = o.order_id
LEFT JOIN shops s ON s.store_id = o.store_id
LEFT JOIN products p ON p.product_id = l.product_id
ORDER BY o.order_datetime, o.order_id, l.line_no NULLS FIRST
