SELECT product_id, product_name, list_price FROM products
WHERE list_price * (SELECT count(*) FROM products) > (SELECT sum(list_price) FROM products)
