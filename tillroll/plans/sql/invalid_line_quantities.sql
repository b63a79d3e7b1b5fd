SELECT DISTINCT 'line_quantity_positive' AS rule, CAST(order_id AS BIGINT) AS id_1, CAST(line_no AS BIGINT) AS id_2, quantity AS value
FROM order_lines WHERE quantity < 1
UNION ALL
SELECT 'stock_not_negative', CAST(store_id AS BIGINT), CAST(product_id AS BIGINT), quantity FROM stock_levels WHERE quantity < 0
