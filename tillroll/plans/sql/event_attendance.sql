SELECT DISTINCT p.id AS person_id, p.name, s.event_name, s.event_date
FROM people p JOIN social_checkins s ON s.person_id = p.id
WHERE s.event_date = 20230617 AND (p.name ILIKE '%ren%' OR p.name ILIKE '%ana%')
