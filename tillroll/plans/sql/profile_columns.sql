SELECT 'shops' AS table_name, 'store_id' AS column_name, 1 AS ordinal, 'int' AS data_type, count(store_id) AS n_non_null, count(*) - count(store_id) AS n_null FROM shops
UNION ALL
SELECT 'shops' AS table_name, 'store_name' AS column_name, 2 AS ordinal, 'string' AS data_type, count(store_name) AS n_non_null, count(*) - count(store_name) AS n_null FROM shops
UNION ALL
SELECT 'shops' AS table_name, 'phone' AS column_name, 3 AS ordinal, 'string' AS data_type, count(phone) AS n_non_null, count(*) - count(phone) AS n_null FROM shops
UNION ALL
SELECT 'shops' AS table_name, 'email' AS column_name, 4 AS ordinal, 'string' AS data_type, count(email) AS n_non_null, count(*) - count(email) AS n_null FROM shops
UNION ALL
SELECT 'shops' AS table_name, 'street' AS column_name, 5 AS ordinal, 'string' AS data_type, count(street) AS n_non_null, count(*) - count(street) AS n_null FROM shops
UNION ALL
SELECT 'shops' AS table_name, 'city' AS column_name, 6 AS ordinal, 'string' AS data_type, count(city) AS n_non_null, count(*) - count(city) AS n_null FROM shops
UNION ALL
SELECT 'shops' AS table_name, 'state' AS column_name, 7 AS ordinal, 'string' AS data_type, count(state) AS n_non_null, count(*) - count(state) AS n_null FROM shops
UNION ALL
SELECT 'shops' AS table_name, 'zip_code' AS column_name, 8 AS ordinal, 'string' AS data_type, count(zip_code) AS n_non_null, count(*) - count(zip_code) AS n_null FROM shops
UNION ALL
SELECT 'staff' AS table_name, 'staff_id' AS column_name, 1 AS ordinal, 'int' AS data_type, count(staff_id) AS n_non_null, count(*) - count(staff_id) AS n_null FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'first_name' AS column_name, 2 AS ordinal, 'string' AS data_type, count(first_name) AS n_non_null, count(*) - count(first_name) AS n_null FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'last_name' AS column_name, 3 AS ordinal, 'string' AS data_type, count(last_name) AS n_non_null, count(*) - count(last_name) AS n_null FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'email' AS column_name, 4 AS ordinal, 'string' AS data_type, count(email) AS n_non_null, count(*) - count(email) AS n_null FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'phone' AS column_name, 5 AS ordinal, 'string' AS data_type, count(phone) AS n_non_null, count(*) - count(phone) AS n_null FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'active' AS column_name, 6 AS ordinal, 'int' AS data_type, count(active) AS n_non_null, count(*) - count(active) AS n_null FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'store_id' AS column_name, 7 AS ordinal, 'int' AS data_type, count(store_id) AS n_non_null, count(*) - count(store_id) AS n_null FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'manager_id' AS column_name, 8 AS ordinal, 'int' AS data_type, count(manager_id) AS n_non_null, count(*) - count(manager_id) AS n_null FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'title' AS column_name, 9 AS ordinal, 'string' AS data_type, count(title) AS n_non_null, count(*) - count(title) AS n_null FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'hire_date' AS column_name, 10 AS ordinal, 'date' AS data_type, count(hire_date) AS n_non_null, count(*) - count(hire_date) AS n_null FROM staff
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 1 AS ordinal, 'bigint' AS data_type, count(product_id) AS n_non_null, count(*) - count(product_id) AS n_null FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, 2 AS ordinal, 'string' AS data_type, count(product_name) AS n_non_null, count(*) - count(product_name) AS n_null FROM products
UNION ALL
SELECT 'products' AS table_name, 'brand_name' AS column_name, 3 AS ordinal, 'string' AS data_type, count(brand_name) AS n_non_null, count(*) - count(brand_name) AS n_null FROM products
UNION ALL
SELECT 'products' AS table_name, 'category_name' AS column_name, 4 AS ordinal, 'string' AS data_type, count(category_name) AS n_non_null, count(*) - count(category_name) AS n_null FROM products
UNION ALL
SELECT 'products' AS table_name, 'subcategory' AS column_name, 5 AS ordinal, 'string' AS data_type, count(subcategory) AS n_non_null, count(*) - count(subcategory) AS n_null FROM products
UNION ALL
SELECT 'products' AS table_name, 'model_year' AS column_name, 6 AS ordinal, 'int' AS data_type, count(model_year) AS n_non_null, count(*) - count(model_year) AS n_null FROM products
UNION ALL
SELECT 'products' AS table_name, 'list_price' AS column_name, 7 AS ordinal, 'decimal(12,2)' AS data_type, count(list_price) AS n_non_null, count(*) - count(list_price) AS n_null FROM products
UNION ALL
SELECT 'stock_levels' AS table_name, 'store_id' AS column_name, 1 AS ordinal, 'int' AS data_type, count(store_id) AS n_non_null, count(*) - count(store_id) AS n_null FROM stock_levels
UNION ALL
SELECT 'stock_levels' AS table_name, 'product_id' AS column_name, 2 AS ordinal, 'bigint' AS data_type, count(product_id) AS n_non_null, count(*) - count(product_id) AS n_null FROM stock_levels
UNION ALL
SELECT 'stock_levels' AS table_name, 'quantity' AS column_name, 3 AS ordinal, 'int' AS data_type, count(quantity) AS n_non_null, count(*) - count(quantity) AS n_null FROM stock_levels
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 1 AS ordinal, 'bigint' AS data_type, count(customer_id) AS n_non_null, count(*) - count(customer_id) AS n_null FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'first_name' AS column_name, 2 AS ordinal, 'string' AS data_type, count(first_name) AS n_non_null, count(*) - count(first_name) AS n_null FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'last_name' AS column_name, 3 AS ordinal, 'string' AS data_type, count(last_name) AS n_non_null, count(*) - count(last_name) AS n_null FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, 4 AS ordinal, 'string' AS data_type, count(email) AS n_non_null, count(*) - count(email) AS n_null FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'phone' AS column_name, 5 AS ordinal, 'string' AS data_type, count(phone) AS n_non_null, count(*) - count(phone) AS n_null FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'street' AS column_name, 6 AS ordinal, 'string' AS data_type, count(street) AS n_non_null, count(*) - count(street) AS n_null FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'city' AS column_name, 7 AS ordinal, 'string' AS data_type, count(city) AS n_non_null, count(*) - count(city) AS n_null FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'state' AS column_name, 8 AS ordinal, 'string' AS data_type, count(state) AS n_non_null, count(*) - count(state) AS n_null FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'zip_code' AS column_name, 9 AS ordinal, 'string' AS data_type, count(zip_code) AS n_non_null, count(*) - count(zip_code) AS n_null FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'segment' AS column_name, 10 AS ordinal, 'string' AS data_type, count(segment) AS n_non_null, count(*) - count(segment) AS n_null FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'created_at' AS column_name, 11 AS ordinal, 'timestamp_ntz' AS data_type, count(created_at) AS n_non_null, count(*) - count(created_at) AS n_null FROM customers
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, 1 AS ordinal, 'bigint' AS data_type, count(order_id) AS n_non_null, count(*) - count(order_id) AS n_null FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, 2 AS ordinal, 'bigint' AS data_type, count(customer_id) AS n_non_null, count(*) - count(customer_id) AS n_null FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'store_id' AS column_name, 3 AS ordinal, 'int' AS data_type, count(store_id) AS n_non_null, count(*) - count(store_id) AS n_null FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'staff_id' AS column_name, 4 AS ordinal, 'int' AS data_type, count(staff_id) AS n_non_null, count(*) - count(staff_id) AS n_null FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_datetime' AS column_name, 5 AS ordinal, 'timestamp_ntz' AS data_type, count(order_datetime) AS n_non_null, count(*) - count(order_datetime) AS n_null FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'status' AS column_name, 6 AS ordinal, 'string' AS data_type, count(status) AS n_non_null, count(*) - count(status) AS n_null FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'payment_method' AS column_name, 7 AS ordinal, 'string' AS data_type, count(payment_method) AS n_non_null, count(*) - count(payment_method) AS n_null FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'ship_date' AS column_name, 8 AS ordinal, 'date' AS data_type, count(ship_date) AS n_non_null, count(*) - count(ship_date) AS n_null FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'updated_at' AS column_name, 9 AS ordinal, 'timestamp_ntz' AS data_type, count(updated_at) AS n_non_null, count(*) - count(updated_at) AS n_null FROM shop_orders
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, 1 AS ordinal, 'bigint' AS data_type, count(order_id) AS n_non_null, count(*) - count(order_id) AS n_null FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'line_no' AS column_name, 2 AS ordinal, 'int' AS data_type, count(line_no) AS n_non_null, count(*) - count(line_no) AS n_null FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, 3 AS ordinal, 'bigint' AS data_type, count(product_id) AS n_non_null, count(*) - count(product_id) AS n_null FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, 4 AS ordinal, 'int' AS data_type, count(quantity) AS n_non_null, count(*) - count(quantity) AS n_null FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'list_price' AS column_name, 5 AS ordinal, 'decimal(12,2)' AS data_type, count(list_price) AS n_non_null, count(*) - count(list_price) AS n_null FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'discount' AS column_name, 6 AS ordinal, 'decimal(4,2)' AS data_type, count(discount) AS n_non_null, count(*) - count(discount) AS n_null FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'loaded_at' AS column_name, 7 AS ordinal, 'timestamp_ntz' AS data_type, count(loaded_at) AS n_non_null, count(*) - count(loaded_at) AS n_null FROM order_lines
UNION ALL
SELECT 'store_extract' AS table_name, 'row_id' AS column_name, 1 AS ordinal, 'bigint' AS data_type, count(row_id) AS n_non_null, count(*) - count(row_id) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'order_ref' AS column_name, 2 AS ordinal, 'string' AS data_type, count(order_ref) AS n_non_null, count(*) - count(order_ref) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'order_date' AS column_name, 3 AS ordinal, 'string' AS data_type, count(order_date) AS n_non_null, count(*) - count(order_date) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'ship_date' AS column_name, 4 AS ordinal, 'string' AS data_type, count(ship_date) AS n_non_null, count(*) - count(ship_date) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'ship_mode' AS column_name, 5 AS ordinal, 'string' AS data_type, count(ship_mode) AS n_non_null, count(*) - count(ship_mode) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'customer_ref' AS column_name, 6 AS ordinal, 'string' AS data_type, count(customer_ref) AS n_non_null, count(*) - count(customer_ref) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'customer_name' AS column_name, 7 AS ordinal, 'string' AS data_type, count(customer_name) AS n_non_null, count(*) - count(customer_name) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'segment' AS column_name, 8 AS ordinal, 'string' AS data_type, count(segment) AS n_non_null, count(*) - count(segment) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'country' AS column_name, 9 AS ordinal, 'string' AS data_type, count(country) AS n_non_null, count(*) - count(country) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'city' AS column_name, 10 AS ordinal, 'string' AS data_type, count(city) AS n_non_null, count(*) - count(city) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'state' AS column_name, 11 AS ordinal, 'string' AS data_type, count(state) AS n_non_null, count(*) - count(state) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'postal_code' AS column_name, 12 AS ordinal, 'string' AS data_type, count(postal_code) AS n_non_null, count(*) - count(postal_code) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'region' AS column_name, 13 AS ordinal, 'string' AS data_type, count(region) AS n_non_null, count(*) - count(region) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'product_ref' AS column_name, 14 AS ordinal, 'string' AS data_type, count(product_ref) AS n_non_null, count(*) - count(product_ref) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'category' AS column_name, 15 AS ordinal, 'string' AS data_type, count(category) AS n_non_null, count(*) - count(category) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'sub_category' AS column_name, 16 AS ordinal, 'string' AS data_type, count(sub_category) AS n_non_null, count(*) - count(sub_category) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'product_name' AS column_name, 17 AS ordinal, 'string' AS data_type, count(product_name) AS n_non_null, count(*) - count(product_name) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'sales' AS column_name, 18 AS ordinal, 'double' AS data_type, count(sales) AS n_non_null, count(*) - count(sales) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'quantity' AS column_name, 19 AS ordinal, 'int' AS data_type, count(quantity) AS n_non_null, count(*) - count(quantity) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'discount' AS column_name, 20 AS ordinal, 'double' AS data_type, count(discount) AS n_non_null, count(*) - count(discount) AS n_null FROM store_extract
UNION ALL
SELECT 'store_extract' AS table_name, 'profit' AS column_name, 21 AS ordinal, 'double' AS data_type, count(profit) AS n_non_null, count(*) - count(profit) AS n_null FROM store_extract
UNION ALL
SELECT 'people' AS table_name, 'id' AS column_name, 1 AS ordinal, 'bigint' AS data_type, count(id) AS n_non_null, count(*) - count(id) AS n_null FROM people
UNION ALL
SELECT 'people' AS table_name, 'name' AS column_name, 2 AS ordinal, 'string' AS data_type, count(name) AS n_non_null, count(*) - count(name) AS n_null FROM people
UNION ALL
SELECT 'people' AS table_name, 'license_id' AS column_name, 3 AS ordinal, 'bigint' AS data_type, count(license_id) AS n_non_null, count(*) - count(license_id) AS n_null FROM people
UNION ALL
SELECT 'people' AS table_name, 'address_number' AS column_name, 4 AS ordinal, 'int' AS data_type, count(address_number) AS n_non_null, count(*) - count(address_number) AS n_null FROM people
UNION ALL
SELECT 'people' AS table_name, 'address_street_name' AS column_name, 5 AS ordinal, 'string' AS data_type, count(address_street_name) AS n_non_null, count(*) - count(address_street_name) AS n_null FROM people
UNION ALL
SELECT 'people' AS table_name, 'ssn' AS column_name, 6 AS ordinal, 'string' AS data_type, count(ssn) AS n_non_null, count(*) - count(ssn) AS n_null FROM people
UNION ALL
SELECT 'licences' AS table_name, 'id' AS column_name, 1 AS ordinal, 'bigint' AS data_type, count(id) AS n_non_null, count(*) - count(id) AS n_null FROM licences
UNION ALL
SELECT 'licences' AS table_name, 'age' AS column_name, 2 AS ordinal, 'int' AS data_type, count(age) AS n_non_null, count(*) - count(age) AS n_null FROM licences
UNION ALL
SELECT 'licences' AS table_name, 'height' AS column_name, 3 AS ordinal, 'int' AS data_type, count(height) AS n_non_null, count(*) - count(height) AS n_null FROM licences
UNION ALL
SELECT 'licences' AS table_name, 'eye_color' AS column_name, 4 AS ordinal, 'string' AS data_type, count(eye_color) AS n_non_null, count(*) - count(eye_color) AS n_null FROM licences
UNION ALL
SELECT 'licences' AS table_name, 'hair_color' AS column_name, 5 AS ordinal, 'string' AS data_type, count(hair_color) AS n_non_null, count(*) - count(hair_color) AS n_null FROM licences
UNION ALL
SELECT 'licences' AS table_name, 'gender' AS column_name, 6 AS ordinal, 'string' AS data_type, count(gender) AS n_non_null, count(*) - count(gender) AS n_null FROM licences
UNION ALL
SELECT 'licences' AS table_name, 'plate_number' AS column_name, 7 AS ordinal, 'string' AS data_type, count(plate_number) AS n_non_null, count(*) - count(plate_number) AS n_null FROM licences
UNION ALL
SELECT 'licences' AS table_name, 'car_make' AS column_name, 8 AS ordinal, 'string' AS data_type, count(car_make) AS n_non_null, count(*) - count(car_make) AS n_null FROM licences
UNION ALL
SELECT 'licences' AS table_name, 'car_model' AS column_name, 9 AS ordinal, 'string' AS data_type, count(car_model) AS n_non_null, count(*) - count(car_model) AS n_null FROM licences
UNION ALL
SELECT 'gym_members' AS table_name, 'id' AS column_name, 1 AS ordinal, 'string' AS data_type, count(id) AS n_non_null, count(*) - count(id) AS n_null FROM gym_members
UNION ALL
SELECT 'gym_members' AS table_name, 'person_id' AS column_name, 2 AS ordinal, 'bigint' AS data_type, count(person_id) AS n_non_null, count(*) - count(person_id) AS n_null FROM gym_members
UNION ALL
SELECT 'gym_members' AS table_name, 'name' AS column_name, 3 AS ordinal, 'string' AS data_type, count(name) AS n_non_null, count(*) - count(name) AS n_null FROM gym_members
UNION ALL
SELECT 'gym_members' AS table_name, 'membership_start_date' AS column_name, 4 AS ordinal, 'int' AS data_type, count(membership_start_date) AS n_non_null, count(*) - count(membership_start_date) AS n_null FROM gym_members
UNION ALL
SELECT 'gym_members' AS table_name, 'membership_status' AS column_name, 5 AS ordinal, 'string' AS data_type, count(membership_status) AS n_non_null, count(*) - count(membership_status) AS n_null FROM gym_members
UNION ALL
SELECT 'gym_checkins' AS table_name, 'membership_id' AS column_name, 1 AS ordinal, 'string' AS data_type, count(membership_id) AS n_non_null, count(*) - count(membership_id) AS n_null FROM gym_checkins
UNION ALL
SELECT 'gym_checkins' AS table_name, 'check_in_date' AS column_name, 2 AS ordinal, 'int' AS data_type, count(check_in_date) AS n_non_null, count(*) - count(check_in_date) AS n_null FROM gym_checkins
UNION ALL
SELECT 'gym_checkins' AS table_name, 'check_in_time' AS column_name, 3 AS ordinal, 'int' AS data_type, count(check_in_time) AS n_non_null, count(*) - count(check_in_time) AS n_null FROM gym_checkins
UNION ALL
SELECT 'gym_checkins' AS table_name, 'check_out_time' AS column_name, 4 AS ordinal, 'int' AS data_type, count(check_out_time) AS n_non_null, count(*) - count(check_out_time) AS n_null FROM gym_checkins
