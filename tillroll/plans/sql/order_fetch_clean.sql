WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
c AS (SELECT DISTINCT * FROM customers)
SELECT o.order_id, o.customer_id, trim(c.first_name) AS first_name, trim(c.last_name) AS last_name,
       coalesce(CASE WHEN c.city <> 'NULL' THEN c.city END, 'Unknown') AS city,
       coalesce(CASE WHEN c.state <> 'NULL' THEN c.state END, 'Unknown') AS state,
       CAST(o.order_datetime AS DATE) AS order_date, o.status
FROM cur o JOIN c ON c.customer_id = o.customer_id
