SELECT p.id AS person_id, p.name, l.id AS licence_id, l.plate_number, l.car_make, l.car_model
FROM licences l JOIN people p ON p.license_id = l.id WHERE strpos(lower(l.plate_number), 'h4') > 0
