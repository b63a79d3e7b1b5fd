WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
units AS (SELECT order_id, sum(quantity) AS total_items FROM (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1) GROUP BY order_id)
SELECT o.order_id, o.status, CAST(u.total_items AS BIGINT) AS total_items FROM cur o LEFT JOIN units u USING (order_id)
