WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_datetime) AS DATE) AS month FROM cur
      WHERE status = 'paid' AND customer_id IN (SELECT customer_id FROM customers)),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
r AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since, count(*) AS active_customers
      FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT r.cohort_month, r.months_since, z.cohort_size, r.active_customers,
       CAST(r.active_customers AS DOUBLE) / z.cohort_size AS retention
FROM r JOIN z USING (cohort_month)
