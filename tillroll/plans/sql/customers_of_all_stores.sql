WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), cust AS (SELECT DISTINCT * FROM customers),
cov AS (SELECT customer_id, count(DISTINCT store_id) AS n FROM cur
        WHERE status = 'paid' AND store_id IN (SELECT store_id FROM shops) GROUP BY customer_id)
SELECT c.customer_id, trim(c.first_name) || ' ' || trim(c.last_name) AS customer_name
FROM cust c JOIN cov ON cov.customer_id = c.customer_id
WHERE cov.n = (SELECT count(DISTINCT store_id) FROM shops)
