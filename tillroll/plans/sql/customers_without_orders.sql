SELECT DISTINCT customer_id, first_name, last_name, city, state FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL)
