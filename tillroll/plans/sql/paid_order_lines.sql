-- One row per sold line of a paid current order with shop, customer and product names.
WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1),
cust AS (SELECT DISTINCT * FROM customers)
SELECT l.order_id, l.line_no, o.order_datetime, o.store_id, s.store_name,
       o.customer_id, trim(c.first_name) || ' ' || trim(c.last_name) AS customer_name,
       l.product_id, p.product_name, p.category_name, l.quantity,
       p.list_price AS unit_price,
       CAST(l.quantity * p.list_price AS DECIMAL(38,2)) AS line_total
FROM lines l
JOIN cur o ON o.order_id = l.order_id AND o.status = 'paid'
JOIN shops s ON s.store_id = o.store_id
JOIN products p ON p.product_id = l.product_id
JOIN cust c ON c.customer_id = o.customer_id
