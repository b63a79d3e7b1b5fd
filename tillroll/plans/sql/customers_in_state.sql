-- ordered
SELECT DISTINCT customer_id, first_name, last_name, city, state FROM customers
WHERE lower(trim(state)) = 'ny'
ORDER BY last_name NULLS FIRST, first_name NULLS FIRST, customer_id
