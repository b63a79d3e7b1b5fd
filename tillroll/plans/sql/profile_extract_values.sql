SELECT 'segment' AS column_name, CAST(segment AS VARCHAR) AS value, count(*) AS n_rows FROM store_extract GROUP BY segment
UNION ALL
SELECT 'ship_mode' AS column_name, CAST(ship_mode AS VARCHAR) AS value, count(*) AS n_rows FROM store_extract GROUP BY ship_mode
UNION ALL
SELECT 'region' AS column_name, CAST(region AS VARCHAR) AS value, count(*) AS n_rows FROM store_extract GROUP BY region
UNION ALL
SELECT 'category' AS column_name, CAST(category AS VARCHAR) AS value, count(*) AS n_rows FROM store_extract GROUP BY category
UNION ALL
SELECT 'sub_category' AS column_name, CAST(sub_category AS VARCHAR) AS value, count(*) AS n_rows FROM store_extract GROUP BY sub_category
UNION ALL
SELECT 'country' AS column_name, CAST(country AS VARCHAR) AS value, count(*) AS n_rows FROM store_extract GROUP BY country
