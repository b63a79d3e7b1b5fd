SELECT category_name, count(DISTINCT product_id) AS product_count FROM products GROUP BY category_name
