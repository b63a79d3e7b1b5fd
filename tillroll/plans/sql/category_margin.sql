SELECT category, CASE WHEN sum(CAST(sales AS DECIMAL(38,10))) = 0 THEN NULL ELSE
  round(CAST(sum(CAST(profit AS DECIMAL(38,10))) AS DOUBLE) / CAST(sum(CAST(sales AS DECIMAL(38,10))) AS DOUBLE), 2) END AS profit_margin
FROM (SELECT * FROM store_extract QUALIFY row_number() OVER (PARTITION BY row_id) = 1) GROUP BY category
