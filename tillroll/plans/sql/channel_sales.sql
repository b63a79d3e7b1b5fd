WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1)
SELECT 'shops' AS channel, CAST(date_trunc('month', order_datetime) AS DATE) AS month, category_name AS category,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(quantity * l.list_price * (1 - discount)) AS DOUBLE) AS sales
FROM lines l JOIN cur USING (order_id) LEFT JOIN products USING (product_id) WHERE status = 'paid' GROUP BY ALL
UNION ALL
SELECT 'extract', CAST(date_trunc('month', CASE WHEN regexp_full_match(trim(order_date), '[0-9]{1,2}(/[0-9]{1,2}/|-[0-9]{1,2}-)[0-9]{4}') THEN CAST(try_strptime(replace(trim(order_date), '-', '/'), '%d/%m/%Y') AS DATE) END) AS DATE) AS month, category,
       CAST(sum(quantity) AS BIGINT), sum(sales) FROM (SELECT DISTINCT * FROM store_extract) GROUP BY ALL
