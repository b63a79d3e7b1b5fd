SELECT customer_ref, min(customer_name) AS customer_name, count(DISTINCT order_ref) AS total_orders
FROM store_extract GROUP BY customer_ref HAVING count(DISTINCT order_ref) > 5
