SELECT order_id, CAST(sum(quantity) AS BIGINT) AS total_items
FROM (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1) GROUP BY order_id
