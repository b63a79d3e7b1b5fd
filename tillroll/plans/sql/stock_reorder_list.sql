WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1),
paid AS (SELECT order_id, store_id, CAST(order_datetime AS DATE) AS day FROM cur WHERE status = 'paid'),
sold AS (SELECT store_id, product_id, sum(quantity) AS units FROM lines JOIN paid USING (order_id)
         WHERE day > (SELECT max(day) FROM paid) - INTERVAL 28 DAY GROUP BY ALL)
SELECT k.store_id, k.product_id, s.store_name, p.product_name, l.supplier_name, k.quantity AS on_hand,
       CAST(units AS BIGINT) AS units_28d, k.quantity * 28.0 / units AS cover_days, l.lead_days
FROM stock_levels k JOIN sold USING (store_id, product_id) JOIN lead_times l ON l.product_id = k.product_id
LEFT JOIN shops s ON s.store_id = k.store_id LEFT JOIN products p ON p.product_id = k.product_id
WHERE k.quantity * 28 < l.lead_days * units
