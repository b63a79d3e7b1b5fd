WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
paid AS (SELECT order_id, store_id, CAST(order_datetime AS DATE) AS day FROM cur WHERE status = 'paid'),
recent AS (SELECT * FROM paid WHERE day > (SELECT max(day) FROM paid) - INTERVAL 28 DAY),
sold AS (SELECT r.store_id, l.product_id, sum(l.quantity) AS units
         FROM (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1) l JOIN recent r USING (order_id) GROUP BY 1, 2)
SELECT k.store_id, k.product_id, k.quantity AS on_hand, CAST(coalesce(s.units, 0) AS BIGINT) AS units_recent,
       CASE WHEN coalesce(s.units, 0) = 0 THEN NULL ELSE k.quantity * 28.0 / s.units END AS cover_days
FROM stock_levels k LEFT JOIN sold s ON s.store_id = k.store_id AND s.product_id = k.product_id
