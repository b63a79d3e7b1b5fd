SELECT product_id, product_name, category_name, list_price FROM products
