WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1),
orders AS (SELECT order_id, store_id, status, CAST(date_trunc('month', order_datetime) AS DATE) AS month FROM cur),
booked AS (SELECT v.order_id, v.status AS then_status FROM shop_orders v JOIN orders o USING (order_id)
           WHERE v.updated_at < o.month + INTERVAL 1 MONTH
           QUALIFY row_number() OVER (PARTITION BY v.order_id ORDER BY v.updated_at DESC) = 1),
valued AS (SELECT store_id, month, quantity * list_price * (1 - discount) AS value, status,
                  then_status = 'paid' AND loaded_at < month + INTERVAL 1 MONTH AS in_books
           FROM orders LEFT JOIN booked USING (order_id) LEFT JOIN lines USING (order_id)),
sums AS (SELECT store_id, month, coalesce(sum(value) FILTER (in_books), 0) AS booked_revenue,
                coalesce(sum(value) FILTER (status = 'paid'), 0) AS current_revenue FROM valued GROUP BY ALL)
SELECT *, current_revenue - booked_revenue AS change FROM sums
