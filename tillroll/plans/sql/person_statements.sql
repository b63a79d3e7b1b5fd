SELECT p.id AS person_id, p.name, i.transcript FROM people p JOIN interviews i ON i.person_id = p.id
WHERE p.name ILIKE '%ren%'
