WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT l.order_id, CAST(sum(l.quantity) AS BIGINT) AS total_items
FROM (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1) l
JOIN cur o ON o.order_id = l.order_id AND o.status = 'paid' GROUP BY l.order_id
