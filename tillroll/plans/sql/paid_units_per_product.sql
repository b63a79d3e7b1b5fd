WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT l.product_id, CAST(sum(CASE WHEN o.status = 'paid' THEN l.quantity ELSE 0 END) AS BIGINT) AS total_units_paid
FROM (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1) l JOIN cur o USING (order_id)
GROUP BY l.product_id
