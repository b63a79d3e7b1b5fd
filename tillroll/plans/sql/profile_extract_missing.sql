SELECT 'row_id' AS column_name, count(*) FILTER (WHERE row_id IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'order_ref' AS column_name, count(*) FILTER (WHERE order_ref IS NULL) AS n_null, CAST(count(*) FILTER (WHERE order_ref IS NOT NULL AND trim(order_ref) = '') AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS n_null, CAST(count(*) FILTER (WHERE order_date IS NOT NULL AND trim(order_date) = '') AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'ship_date' AS column_name, count(*) FILTER (WHERE ship_date IS NULL) AS n_null, CAST(count(*) FILTER (WHERE ship_date IS NOT NULL AND trim(ship_date) = '') AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'ship_mode' AS column_name, count(*) FILTER (WHERE ship_mode IS NULL) AS n_null, CAST(count(*) FILTER (WHERE ship_mode IS NOT NULL AND trim(ship_mode) = '') AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'customer_ref' AS column_name, count(*) FILTER (WHERE customer_ref IS NULL) AS n_null, CAST(count(*) FILTER (WHERE customer_ref IS NOT NULL AND trim(customer_ref) = '') AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL) AS n_null, CAST(count(*) FILTER (WHERE customer_name IS NOT NULL AND trim(customer_name) = '') AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'segment' AS column_name, count(*) FILTER (WHERE segment IS NULL) AS n_null, CAST(count(*) FILTER (WHERE segment IS NOT NULL AND trim(segment) = '') AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS n_null, CAST(count(*) FILTER (WHERE country IS NOT NULL AND trim(country) = '') AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS n_null, CAST(count(*) FILTER (WHERE city IS NOT NULL AND trim(city) = '') AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS n_null, CAST(count(*) FILTER (WHERE state IS NOT NULL AND trim(state) = '') AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'postal_code' AS column_name, count(*) FILTER (WHERE postal_code IS NULL) AS n_null, CAST(count(*) FILTER (WHERE postal_code IS NOT NULL AND trim(postal_code) = '') AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS n_null, CAST(count(*) FILTER (WHERE region IS NOT NULL AND trim(region) = '') AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'product_ref' AS column_name, count(*) FILTER (WHERE product_ref IS NULL) AS n_null, CAST(count(*) FILTER (WHERE product_ref IS NOT NULL AND trim(product_ref) = '') AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS n_null, CAST(count(*) FILTER (WHERE category IS NOT NULL AND trim(category) = '') AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'sub_category' AS column_name, count(*) FILTER (WHERE sub_category IS NULL) AS n_null, CAST(count(*) FILTER (WHERE sub_category IS NOT NULL AND trim(sub_category) = '') AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS n_null, CAST(count(*) FILTER (WHERE product_name IS NOT NULL AND trim(product_name) = '') AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'sales' AS column_name, count(*) FILTER (WHERE sales IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(count(*) FILTER (WHERE isnan(sales)) AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'discount' AS column_name, count(*) FILTER (WHERE discount IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(count(*) FILTER (WHERE isnan(discount)) AS BIGINT) AS n_nan FROM store_extract
UNION ALL
SELECT 'profit' AS column_name, count(*) FILTER (WHERE profit IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_blank, CAST(count(*) FILTER (WHERE isnan(profit)) AS BIGINT) AS n_nan FROM store_extract
