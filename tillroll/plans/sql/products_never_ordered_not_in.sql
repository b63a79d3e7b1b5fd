SELECT product_id, product_name, list_price FROM products
WHERE product_id NOT IN (SELECT product_id FROM order_lines)
