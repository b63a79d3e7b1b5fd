WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_id, line_no) = 1),
d AS (SELECT DISTINCT order_id, CAST(order_datetime AS DATE) AS order_date FROM shop_orders)
SELECT d.order_date, l.product_id, CAST(sum(l.quantity) AS BIGINT) AS units, count(*) AS line_count
FROM l JOIN d USING (order_id) WHERE l.quantity >= 1 GROUP BY 1, 2
