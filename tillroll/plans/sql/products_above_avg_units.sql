WITH u AS (SELECT l.product_id, p.product_name, sum(l.quantity) AS total_units_sold
           FROM (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1) l JOIN products p ON p.product_id = l.product_id
           WHERE l.order_id IN (SELECT order_id FROM shop_orders) GROUP BY 1, 2)
SELECT product_id, product_name, CAST(total_units_sold AS BIGINT) AS total_units_sold FROM u
WHERE total_units_sold * (SELECT count(*) FROM u) > (SELECT sum(total_units_sold) FROM u)
