SELECT 'shops' AS table_name, count(*) AS n_rows FROM shops
UNION ALL
SELECT 'staff' AS table_name, count(*) AS n_rows FROM staff
UNION ALL
SELECT 'products' AS table_name, count(*) AS n_rows FROM products
UNION ALL
SELECT 'stock_levels' AS table_name, count(*) AS n_rows FROM stock_levels
UNION ALL
SELECT 'customers' AS table_name, count(*) AS n_rows FROM customers
UNION ALL
SELECT 'shop_orders' AS table_name, count(*) AS n_rows FROM shop_orders
UNION ALL
SELECT 'order_lines' AS table_name, count(*) AS n_rows FROM order_lines
UNION ALL
SELECT 'store_extract' AS table_name, count(*) AS n_rows FROM store_extract
UNION ALL
SELECT 'people' AS table_name, count(*) AS n_rows FROM people
UNION ALL
SELECT 'licences' AS table_name, count(*) AS n_rows FROM licences
UNION ALL
SELECT 'gym_members' AS table_name, count(*) AS n_rows FROM gym_members
UNION ALL
SELECT 'gym_checkins' AS table_name, count(*) AS n_rows FROM gym_checkins
