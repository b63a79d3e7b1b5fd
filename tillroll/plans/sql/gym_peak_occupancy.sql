WITH visits AS (
    SELECT DISTINCT check_in_date, membership_id, check_in_time // 100 * 60 + check_in_time % 100 AS a,
           check_out_time // 100 * 60 + check_out_time % 100 AS b
    FROM gym_checkins
    WHERE check_in_time BETWEEN 0 AND 2359 AND check_in_time % 100 < 60 AND check_out_time BETWEEN 0 AND 2359 AND check_out_time % 100 < 60
),
present AS (
    SELECT v.check_in_date, m.minute, count(DISTINCT v.membership_id) AS members
    FROM visits v JOIN range(0, 1440) m(minute) ON m.minute >= v.a AND m.minute < v.b GROUP BY 1, 2
),
peaks AS (SELECT check_in_date, max(members) AS peak_members FROM present GROUP BY 1)
SELECT p.check_in_date, (SELECT count(DISTINCT membership_id) FROM visits v WHERE v.check_in_date = p.check_in_date AND b > a) AS visitors,
       p.peak_members, CAST(min(m.minute) // 60 * 100 + min(m.minute) % 60 AS INTEGER) AS peak_time, count(*) AS peak_minutes
FROM peaks p JOIN present m ON m.check_in_date = p.check_in_date AND m.members = p.peak_members GROUP BY p.check_in_date, p.peak_members
