WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
s AS (SELECT order_id, sum(quantity) AS total_items FROM (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1) GROUP BY order_id)
SELECT cur.*, CAST(s.total_items AS BIGINT) AS total_items FROM cur LEFT JOIN s USING (order_id)
