-- ordered
-- Paid catalogue revenue by shop and category over the paid order lines.
WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1)
SELECT s.store_name, p.category_name,
       CAST(sum(l.quantity * p.list_price) AS DECIMAL(38,2)) AS revenue
FROM lines l
JOIN cur o ON o.order_id = l.order_id AND o.status = 'paid'
JOIN shops s ON s.store_id = o.store_id
JOIN products p ON p.product_id = l.product_id
WHERE o.customer_id IN (SELECT customer_id FROM customers)
GROUP BY s.store_name, p.category_name
ORDER BY revenue DESC, s.store_name, p.category_name
