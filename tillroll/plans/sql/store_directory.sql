-- ordered
SELECT store_id, store_name, city, state FROM shops ORDER BY store_id
