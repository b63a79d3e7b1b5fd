WITH current_orders AS (
    SELECT DISTINCT o.order_id, o.customer_id, o.store_id, o.order_datetime, o.status FROM shop_orders o
    JOIN (SELECT order_id, max(updated_at) AS updated_at FROM shop_orders GROUP BY 1) v USING (order_id, updated_at)
),
lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1),
spent AS (SELECT order_id, sum(quantity * list_price * (1 - discount)) AS net FROM lines GROUP BY 1),
c AS (
    SELECT customer_id, CAST(max(order_datetime) AS DATE) AS last_order_date, count(*) AS n_orders,
           CAST(coalesce(sum(net), 0) AS DECIMAL(38,4)) AS spend
    FROM current_orders LEFT JOIN spent USING (order_id) WHERE status = 'paid' AND customer_id IS NOT NULL GROUP BY 1
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
