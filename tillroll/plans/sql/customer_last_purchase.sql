WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), cust AS (SELECT DISTINCT * FROM customers)
SELECT c.customer_id, trim(c.first_name) || ' ' || trim(c.last_name) AS customer_name,
       (SELECT max(o.order_datetime) FROM cur o WHERE o.customer_id = c.customer_id AND o.status = 'paid') AS last_paid_order_date
FROM cust c
