WITH f AS (SELECT * FROM licences WHERE height BETWEEN 65 AND 67 AND gender = 'female' AND hair_color = 'red'
           AND car_make = 'Voltara' AND car_model = 'Model E'),
h AS (SELECT license_id, id, name FROM people QUALIFY row_number() OVER (PARTITION BY license_id ORDER BY id) = 1)
SELECT f.id AS licence_id, f.height, f.gender, f.hair_color, f.car_make, f.car_model, h.id AS person_id, h.name
FROM f LEFT JOIN h ON h.license_id = f.id
