WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity >= 1),
m AS (SELECT o.store_id, s.store_name, CAST(date_trunc('month', o.order_datetime) AS DATE) AS month, o.payment_method,
             CAST(sum(l.quantity * p.list_price) AS DECIMAL(38,2)) AS revenue
      FROM lines l JOIN cur o ON o.order_id = l.order_id AND o.status = 'paid'
      JOIN products p ON p.product_id = l.product_id JOIN shops s ON s.store_id = o.store_id GROUP BY ALL)
SELECT store_id, store_name, month, payment_method, revenue,
       CAST(sum(revenue) OVER (PARTITION BY store_id, month) AS DECIMAL(38,2)) AS month_revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY store_id, month) AS DOUBLE) AS revenue_share
FROM m
