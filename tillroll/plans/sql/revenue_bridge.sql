WITH current_orders AS (
    SELECT DISTINCT o.order_id, o.customer_id, o.store_id, o.order_datetime, o.status FROM shop_orders o
    JOIN (SELECT order_id, max(updated_at) AS updated_at FROM shop_orders GROUP BY 1) v USING (order_id, updated_at)
),
lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1),
priced AS (
    SELECT o.store_id, CAST(date_trunc('month', o.order_datetime) AS DATE) AS month, o.status,
           l.quantity * coalesce(p.list_price, l.list_price) AS catalogue, l.quantity * l.list_price AS charged,
           l.quantity * l.list_price * (1 - l.discount) AS net
    FROM lines l JOIN current_orders o USING (order_id) LEFT JOIN products p USING (product_id)
    WHERE o.status IN ('paid', 'refunded')
)
SELECT store_id, month, CAST(sum(catalogue) AS DECIMAL(38,4)) AS catalogue_value,
       CAST(sum(charged - catalogue) AS DECIMAL(38,4)) AS price_changes, CAST(sum(net - charged) AS DECIMAL(38,4)) AS discounts,
       CAST(-coalesce(sum(net) FILTER (status = 'refunded'), 0) AS DECIMAL(38,4)) AS refunds,
       CAST(coalesce(sum(net) FILTER (status = 'paid'), 0) AS DECIMAL(38,4)) AS net_revenue
FROM priced GROUP BY 1, 2
