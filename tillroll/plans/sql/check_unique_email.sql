SELECT lower(trim(email)) AS email_key, count(DISTINCT customer_id) AS n_customers FROM customers
WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) > 1
