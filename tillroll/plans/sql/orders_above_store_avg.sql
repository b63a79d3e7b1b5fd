WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1),
pl AS (SELECT o.order_id, o.store_id, o.customer_id, o.order_datetime, o.payment_method, l.quantity * p.list_price AS line_total
       FROM lines l JOIN cur o ON o.order_id = l.order_id AND o.status = 'paid'
       JOIN products p ON p.product_id = l.product_id),
tot AS (SELECT order_id, store_id, customer_id, order_datetime, sum(line_total) AS order_total FROM pl GROUP BY ALL),
shop AS (SELECT store_id, sum(order_total) AS s, count(*) AS n FROM tot GROUP BY store_id),
cust AS (SELECT DISTINCT * FROM customers)
SELECT t.order_id, trim(c.first_name) || ' ' || trim(c.last_name) AS customer_name, sh.store_name, t.order_datetime,
       CAST(t.order_total AS DECIMAL(38,2)) AS order_total
FROM tot t JOIN shop ON shop.store_id = t.store_id
LEFT JOIN cust c ON c.customer_id = t.customer_id LEFT JOIN shops sh ON sh.store_id = t.store_id
WHERE t.order_total * shop.n > shop.s
