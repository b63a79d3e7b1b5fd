SELECT category, avg(discount) AS avg_discount FROM (SELECT * FROM store_extract QUALIFY row_number() OVER (PARTITION BY row_id) = 1) GROUP BY category
