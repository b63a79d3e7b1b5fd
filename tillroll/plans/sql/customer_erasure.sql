SELECT 'customers' AS table_name, count(*) AS rows_before,
       count(*) FILTER (customer_id IN (5000002, 5000017, 5000042)) AS rows_removed, 0 AS rows_changed FROM customers
UNION ALL
SELECT 'shop_orders', count(*), 0, count(*) FILTER (customer_id IN (5000002, 5000017, 5000042)) FROM shop_orders
