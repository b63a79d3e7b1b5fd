SELECT state AS top_selling_state, CAST(round(sum(CAST(sales AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_sales
FROM (SELECT * FROM store_extract QUALIFY row_number() OVER (PARTITION BY row_id) = 1) GROUP BY state ORDER BY sum(CAST(sales AS DECIMAL(38,10))) DESC, state LIMIT 1
