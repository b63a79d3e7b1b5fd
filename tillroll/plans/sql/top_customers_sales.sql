-- ordered
SELECT customer_ref, min(customer_name) AS customer_name,
       CAST(round(sum(CAST(sales AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_sales
FROM (SELECT * FROM store_extract QUALIFY row_number() OVER (PARTITION BY row_id) = 1) GROUP BY customer_ref
ORDER BY sum(CAST(sales AS DECIMAL(38,10))) DESC, customer_ref LIMIT 10
