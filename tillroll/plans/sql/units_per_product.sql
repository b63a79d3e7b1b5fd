-- ordered
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_units
FROM (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1)
WHERE order_id IN (SELECT order_id FROM shop_orders)
GROUP BY product_id ORDER BY total_units DESC, product_id
