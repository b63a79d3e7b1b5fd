SELECT DISTINCT customer_id, first_name, last_name FROM customers WHERE customer_id IN (
  SELECT customer_id FROM shop_orders WHERE order_id IN (
    SELECT order_id FROM order_lines WHERE product_id IN (
      SELECT product_id FROM products WHERE category_name = 'Merch')))
