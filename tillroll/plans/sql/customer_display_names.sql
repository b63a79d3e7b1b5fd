SELECT DISTINCT *, trim(last_name) || ', ' || trim(first_name) AS customer_name FROM customers
