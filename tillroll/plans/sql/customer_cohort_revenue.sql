WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
paid AS (SELECT * FROM cur WHERE status = 'paid' AND customer_id IN (SELECT customer_id FROM customers)),
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_datetime) AS DATE) AS month FROM paid),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
r AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, CAST(date_trunc('month', o.order_datetime) AS DATE)) AS INTEGER) AS months_since,
             sum(l.quantity * p.list_price) AS revenue
      FROM (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1) l
      JOIN paid o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
      JOIN c ON c.customer_id = o.customer_id GROUP BY 1, 2)
SELECT r.cohort_month, r.months_since, z.cohort_size, CAST(r.revenue AS DECIMAL(38,2)) AS revenue
FROM r JOIN z USING (cohort_month)
