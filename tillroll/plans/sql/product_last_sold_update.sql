WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
ls AS (SELECT l.product_id, max(o.order_datetime) AS last_sold_at FROM order_lines l
       JOIN cur o ON o.order_id = l.order_id AND o.status = 'paid' WHERE l.quantity >= 1 GROUP BY 1)
SELECT p.*, ls.last_sold_at FROM products p LEFT JOIN ls USING (product_id)
