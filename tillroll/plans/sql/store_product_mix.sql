WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1),
sp AS (SELECT o.store_id, l.product_id, sum(l.quantity) AS units, sum(l.quantity * p.list_price) AS revenue
       FROM lines l JOIN cur o ON o.order_id = l.order_id AND o.status = 'paid'
       JOIN products p ON p.product_id = l.product_id
       WHERE o.store_id IN (SELECT store_id FROM shops) GROUP BY 1, 2)
SELECT s.store_name, p.category_name, CAST(sum(sp.units) AS BIGINT) AS total_units,
       CAST(sum(sp.revenue) AS DECIMAL(38,2)) AS total_revenue
FROM sp JOIN shops s USING (store_id) JOIN products p USING (product_id) GROUP BY 1, 2
