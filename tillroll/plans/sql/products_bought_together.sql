WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
held AS (SELECT DISTINCT l.order_id, l.product_id FROM order_lines l JOIN cur USING (order_id)
         WHERE cur.status = 'paid' AND l.quantity >= 1),
n AS (SELECT product_id, count(*) AS orders FROM held GROUP BY ALL),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b
