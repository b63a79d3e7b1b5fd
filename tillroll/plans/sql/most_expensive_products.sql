-- ordered
SELECT product_id, product_name, list_price FROM products ORDER BY list_price DESC, product_id LIMIT 3
