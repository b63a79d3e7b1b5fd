SELECT DISTINCT * FROM customers WHERE lower(trim(city)) = 'bellmont'
