SELECT category, CAST(round(sum(CAST(profit AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_profit FROM (SELECT * FROM store_extract QUALIFY row_number() OVER (PARTITION BY row_id) = 1) GROUP BY category
