SELECT 'shops' AS table_name, (SELECT count(*) FROM shops) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shops)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shops) WHERE NOT coalesce(store_id IS NULL, false)) AS rows_loaded,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shops) WHERE coalesce(store_id IS NULL, false)) AS rows_rejected
UNION ALL
SELECT 'staff' AS table_name, (SELECT count(*) FROM staff) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM staff)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM staff) WHERE NOT coalesce(staff_id IS NULL, false)) AS rows_loaded,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM staff) WHERE coalesce(staff_id IS NULL, false)) AS rows_rejected
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products) WHERE NOT coalesce(product_id IS NULL, false)) AS rows_loaded,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products) WHERE coalesce(product_id IS NULL, false)) AS rows_rejected
UNION ALL
SELECT 'stock_levels' AS table_name, (SELECT count(*) FROM stock_levels) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_levels)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_levels) WHERE NOT coalesce(store_id IS NULL OR product_id IS NULL OR quantity < 0, false)) AS rows_loaded,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_levels) WHERE coalesce(store_id IS NULL OR product_id IS NULL OR quantity < 0, false)) AS rows_rejected
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customers) WHERE NOT coalesce(customer_id IS NULL, false)) AS rows_loaded,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customers) WHERE coalesce(customer_id IS NULL, false)) AS rows_rejected
UNION ALL
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders) WHERE NOT coalesce(order_id IS NULL OR updated_at IS NULL OR status NOT IN ('paid','refunded','void') OR (payment_method IS NOT NULL AND payment_method NOT IN ('cash','card','app')) OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)), false)) AS rows_loaded,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders) WHERE coalesce(order_id IS NULL OR updated_at IS NULL OR status NOT IN ('paid','refunded','void') OR (payment_method IS NOT NULL AND payment_method NOT IN ('cash','card','app')) OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)), false)) AS rows_rejected
UNION ALL
SELECT 'order_lines' AS table_name, (SELECT count(*) FROM order_lines) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines) WHERE NOT coalesce(order_id IS NULL OR line_no IS NULL OR quantity < 1 OR (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)), false)) AS rows_loaded,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines) WHERE coalesce(order_id IS NULL OR line_no IS NULL OR quantity < 1 OR (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)), false)) AS rows_rejected
