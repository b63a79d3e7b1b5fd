WITH current_orders AS (
    SELECT DISTINCT o.order_id, o.customer_id, o.store_id, o.order_datetime, o.status FROM shop_orders o
    JOIN (SELECT order_id, max(updated_at) AS updated_at FROM shop_orders GROUP BY 1) v USING (order_id, updated_at)
),
lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1),
last AS (SELECT max(CAST(order_datetime AS DATE)) AS day FROM current_orders WHERE status = 'paid'),
recent AS (
    SELECT o.store_id, l.product_id, sum(l.quantity) AS units FROM lines l JOIN current_orders o USING (order_id), last
    WHERE o.status = 'paid' AND CAST(o.order_datetime AS DATE) > last.day - 28 GROUP BY 1, 2
),
balance AS (
    SELECT s.store_id, s.product_id, greatest(s.quantity, 0) - coalesce(r.units, 0) AS b
    FROM (SELECT DISTINCT * FROM stock_levels) s LEFT JOIN recent r USING (store_id, product_id)
),
laid AS (
    SELECT *, sum(abs(b)) OVER (PARTITION BY product_id, b > 0 ORDER BY abs(b) DESC, store_id) AS last, abs(b) AS size
    FROM balance WHERE b <> 0
)
SELECT g.product_id, g.store_id AS from_store_id, n.store_id AS to_store_id,
       least(g.last, n.last) - greatest(g.last - g.size, n.last - n.size) AS units
FROM laid g JOIN laid n ON n.product_id = g.product_id AND g.b > 0 AND n.b < 0
WHERE least(g.last, n.last) > greatest(g.last - g.size, n.last - n.size)
