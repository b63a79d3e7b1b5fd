WITH x AS (SELECT * FROM store_extract QUALIFY row_number() OVER (PARTITION BY row_id) = 1)
SELECT (SELECT category FROM x GROUP BY category ORDER BY sum(CAST(profit AS DECIMAL(38,10))) DESC, category LIMIT 1) AS top_category,
       (SELECT sub_category FROM x GROUP BY sub_category ORDER BY sum(CAST(profit AS DECIMAL(38,10))) DESC, sub_category LIMIT 1) AS top_subcategory
