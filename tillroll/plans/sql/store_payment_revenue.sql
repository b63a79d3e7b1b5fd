WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1),
pl AS (SELECT o.order_id, o.store_id, o.customer_id, o.order_datetime, o.payment_method, l.quantity * p.list_price AS line_total
       FROM lines l JOIN cur o ON o.order_id = l.order_id AND o.status = 'paid'
       JOIN products p ON p.product_id = l.product_id),
spr AS (SELECT pl.store_id, s.store_name, pl.payment_method, CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue
        FROM pl JOIN shops s ON s.store_id = pl.store_id GROUP BY ALL)
SELECT * FROM spr
