WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1),
r AS (SELECT p.product_id, p.product_name, sum(l.quantity * p.list_price) AS total_revenue
      FROM lines l JOIN cur o ON o.order_id = l.order_id AND o.status = 'paid'
      JOIN products p ON p.product_id = l.product_id GROUP BY 1, 2)
SELECT product_id, product_name, CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue FROM r
WHERE total_revenue * (SELECT count(*) FROM r) > (SELECT sum(total_revenue) FROM r)
