SELECT 'shops' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM shops)) AS n_distinct, (SELECT count(*) FROM shops) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shops)) AS n_duplicates
UNION ALL
SELECT 'staff' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM staff)) AS n_distinct, (SELECT count(*) FROM staff) - (SELECT count(*) FROM (SELECT DISTINCT * FROM staff)) AS n_duplicates
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS n_distinct, (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS n_duplicates
UNION ALL
SELECT 'stock_levels' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_levels)) AS n_distinct, (SELECT count(*) FROM stock_levels) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_levels)) AS n_duplicates
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS n_distinct, (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS n_duplicates
UNION ALL
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS n_distinct, (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS n_duplicates
UNION ALL
SELECT 'order_lines' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS n_distinct, (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS n_duplicates
UNION ALL
SELECT 'store_extract' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM store_extract)) AS n_distinct, (SELECT count(*) FROM store_extract) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_extract)) AS n_duplicates
UNION ALL
SELECT 'people' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM people)) AS n_distinct, (SELECT count(*) FROM people) - (SELECT count(*) FROM (SELECT DISTINCT * FROM people)) AS n_duplicates
UNION ALL
SELECT 'licences' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM licences)) AS n_distinct, (SELECT count(*) FROM licences) - (SELECT count(*) FROM (SELECT DISTINCT * FROM licences)) AS n_duplicates
UNION ALL
SELECT 'gym_members' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM gym_members)) AS n_distinct, (SELECT count(*) FROM gym_members) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gym_members)) AS n_duplicates
UNION ALL
SELECT 'gym_checkins' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM gym_checkins)) AS n_distinct, (SELECT count(*) FROM gym_checkins) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gym_checkins)) AS n_duplicates
