SELECT DISTINCT 'customers' AS table_name, customer_id AS row_key, 'first_name' AS column_name, CAST(length(first_name) AS BIGINT) AS measure
FROM customers WHERE length(first_name) > 50
UNION SELECT DISTINCT 'customers', customer_id, 'last_name', length(last_name) FROM customers WHERE length(last_name) > 50
UNION SELECT DISTINCT 'products', product_id, 'product_name', length(product_name) FROM products WHERE length(product_name) > 100
UNION SELECT DISTINCT 'products', product_id, 'list_price', CAST(floor(list_price) AS BIGINT) FROM products WHERE abs(list_price) >= 10000
