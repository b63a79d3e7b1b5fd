WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), cust AS (SELECT DISTINCT * FROM customers),
po AS (SELECT o.order_id, o.customer_id, o.order_datetime,
              lag(o.order_datetime) OVER (PARTITION BY o.customer_id ORDER BY o.order_datetime, o.order_id) AS prev_order_datetime
       FROM cur o WHERE o.status = 'paid' AND o.customer_id IN (SELECT customer_id FROM cust))
SELECT po.customer_id, trim(c.first_name) || ' ' || trim(c.last_name) AS customer_name, po.order_id,
       po.order_datetime, po.prev_order_datetime,
       CAST(date_sub('minute', po.prev_order_datetime, po.order_datetime) AS BIGINT) AS minutes_since_prev
FROM po JOIN cust c ON c.customer_id = po.customer_id WHERE po.prev_order_datetime IS NOT NULL
