WITH u AS (SELECT p.category_name, p.product_name, sum(l.quantity) AS total_units
           FROM (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1) l JOIN products p ON p.product_id = l.product_id
           WHERE l.order_id IN (SELECT order_id FROM shop_orders) GROUP BY 1, 2)
SELECT category_name, product_name, CAST(total_units AS BIGINT) AS total_units FROM u
QUALIFY total_units = max(total_units) OVER (PARTITION BY category_name)
