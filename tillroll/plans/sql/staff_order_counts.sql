WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT f.staff_id, f.first_name || ' ' || f.last_name AS staff_name, count(*) AS total_orders
FROM cur o JOIN staff f ON f.staff_id = o.staff_id GROUP BY 1, 2
