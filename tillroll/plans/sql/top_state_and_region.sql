WITH x AS (SELECT * FROM store_extract QUALIFY row_number() OVER (PARTITION BY row_id) = 1)
SELECT (SELECT state FROM x GROUP BY state ORDER BY sum(CAST(sales AS DECIMAL(38,10))) DESC, state LIMIT 1) AS top_state,
       (SELECT region FROM x GROUP BY region ORDER BY sum(CAST(sales AS DECIMAL(38,10))) DESC, region LIMIT 1) AS top_region
