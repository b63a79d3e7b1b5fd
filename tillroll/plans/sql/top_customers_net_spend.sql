-- ordered
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1), cust AS (SELECT DISTINCT * FROM customers)
SELECT c.customer_id, trim(c.first_name) || ' ' || trim(c.last_name) AS customer_name,
       CAST(sum(l.quantity * l.list_price * (1 - l.discount)) AS DECIMAL(38,4)) AS spending
FROM lines l JOIN cur o ON o.order_id = l.order_id JOIN cust c ON c.customer_id = o.customer_id
GROUP BY 1, 2 ORDER BY spending DESC, customer_id LIMIT 5
