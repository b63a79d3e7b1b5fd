SELECT * FROM products WHERE strpos(lower(product_name), 'blend') > 0
