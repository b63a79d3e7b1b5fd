SELECT p.id AS person_id, p.name, i.annual_income FROM people p LEFT JOIN interviews i ON i.person_id = p.id
WHERE p.name ILIKE '%ren%'
