SELECT DISTINCT p.id AS person_id, p.name, s.event_date, s.event_name
FROM people p LEFT JOIN social_checkins s ON s.person_id = p.id
WHERE p.license_id IN (
    SELECT id FROM licences WHERE height BETWEEN 65 AND 67 AND gender = 'female' AND hair_color = 'red'
    AND car_make = 'Voltara' AND car_model = 'Model E')
