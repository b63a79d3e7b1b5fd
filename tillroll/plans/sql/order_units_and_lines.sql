SELECT order_id, CAST(sum(quantity) AS BIGINT) AS total_units, count(*) AS line_count
FROM (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1) WHERE order_id IN (SELECT order_id FROM shop_orders) GROUP BY order_id
