WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
per AS (SELECT l.order_id, sum(l.quantity) AS n FROM (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1) l
        JOIN cur o ON o.order_id = l.order_id AND o.status = 'paid' GROUP BY l.order_id)
SELECT CAST(sum(n) AS DOUBLE) / count(*) AS avg_items FROM per
