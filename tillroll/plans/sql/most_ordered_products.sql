-- ordered
SELECT product_ref, min(product_name) AS product_name, CAST(sum(quantity) AS BIGINT) AS frequency
FROM (SELECT * FROM store_extract QUALIFY row_number() OVER (PARTITION BY row_id) = 1) GROUP BY product_ref ORDER BY frequency DESC, product_ref LIMIT 5
