-- ordered
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1), cust AS (SELECT DISTINCT * FROM customers)
SELECT o.order_id, o.customer_id, trim(c.first_name) || ' ' || trim(c.last_name) AS customer_name,
       s.store_name, o.order_datetime, CAST(sum(l.quantity * p.list_price) AS DECIMAL(38,2)) AS order_total
FROM lines l JOIN cur o ON o.order_id = l.order_id AND o.status = 'paid'
JOIN products p ON p.product_id = l.product_id
JOIN cust c ON c.customer_id = o.customer_id
JOIN shops s ON s.store_id = o.store_id
GROUP BY ALL ORDER BY o.customer_id, o.order_datetime, o.order_id
