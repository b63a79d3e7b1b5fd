SELECT product_id, product_name, list_price FROM products
WHERE category_name = 'Bikes' AND list_price = (SELECT max(list_price) FROM products WHERE category_name = 'Bikes')
