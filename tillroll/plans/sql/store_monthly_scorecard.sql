WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1),
o AS (SELECT *, CAST(date_trunc('month', order_datetime) AS DATE) AS month FROM cur WHERE store_id IN (SELECT store_id FROM shops)),
c AS (SELECT store_id, month, count(*) FILTER (WHERE status = 'paid') AS paid_orders,
             count(*) FILTER (WHERE status = 'refunded') AS refunded_orders,
             count(*) FILTER (WHERE status = 'void') AS void_orders,
             count(DISTINCT customer_id) FILTER (WHERE status = 'paid') AS unique_buyers
      FROM o GROUP BY 1, 2),
r AS (SELECT o.store_id, o.month, sum(l.quantity * p.list_price) AS rev FROM lines l
      JOIN o ON o.order_id = l.order_id AND o.status = 'paid' JOIN products p ON p.product_id = l.product_id GROUP BY 1, 2)
SELECT c.store_id, s.store_name, c.month, c.paid_orders, c.refunded_orders, c.void_orders,
       CAST(coalesce(r.rev, 0) AS DECIMAL(38,2)) AS paid_revenue, c.unique_buyers
FROM c JOIN shops s ON s.store_id = c.store_id LEFT JOIN r ON r.store_id = c.store_id AND r.month = c.month
