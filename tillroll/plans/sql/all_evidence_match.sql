SELECT * FROM people p
WHERE p.license_id IN (SELECT id FROM licences WHERE car_make = 'Voltara')
  AND p.id IN (SELECT g.person_id FROM gym_members g WHERE g.membership_status = 'gold'
               AND g.id IN (SELECT membership_id FROM gym_checkins WHERE check_in_date BETWEEN 20230301 AND 20230331))
