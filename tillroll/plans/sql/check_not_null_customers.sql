SELECT DISTINCT customer_id, 'first_name' AS column_name FROM customers WHERE first_name IS NULL
UNION SELECT DISTINCT customer_id, 'last_name' FROM customers WHERE last_name IS NULL
UNION SELECT DISTINCT customer_id, 'email' FROM customers WHERE email IS NULL
