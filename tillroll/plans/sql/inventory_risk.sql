-- ordered
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1),
sold AS (SELECT o.store_id, l.product_id, sum(l.quantity) AS total_units_sold
         FROM lines l JOIN cur o ON o.order_id = l.order_id AND o.status = 'paid' GROUP BY 1, 2)
SELECT sold.store_id, sold.product_id, s.store_name, p.product_name, k.quantity AS on_hand,
       CAST(sold.total_units_sold AS BIGINT) AS total_units_sold,
       CAST(sold.total_units_sold - k.quantity AS BIGINT) AS units_gap
FROM sold JOIN stock_levels k ON k.store_id = sold.store_id AND k.product_id = sold.product_id
LEFT JOIN shops s ON s.store_id = sold.store_id LEFT JOIN products p ON p.product_id = sold.product_id
WHERE k.quantity < sold.total_units_sold
ORDER BY units_gap DESC, sold.store_id, sold.product_id
