WITH v AS (SELECT DISTINCT * FROM gym_checkins),
m AS (SELECT check_in_date, check_in_time FROM v GROUP BY 1, 2 HAVING count(DISTINCT membership_id) >= 2)
SELECT v.membership_id, v.check_in_date, v.check_in_time, v.check_out_time, g.name, g.membership_status
FROM v JOIN m USING (check_in_date, check_in_time) LEFT JOIN gym_members g ON g.id = v.membership_id
