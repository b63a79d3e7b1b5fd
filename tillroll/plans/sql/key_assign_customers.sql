SELECT customer_id, row_number() OVER (ORDER BY created_at, customer_id) AS surrogate_id
FROM (SELECT DISTINCT customer_id, created_at FROM customers)
