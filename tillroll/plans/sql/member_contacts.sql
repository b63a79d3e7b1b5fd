WITH visits AS (SELECT DISTINCT membership_id AS m, check_in_date AS d,
                       check_in_time // 100 * 60 + check_in_time % 100 AS s, check_out_time // 100 * 60 + check_out_time % 100 AS e
                FROM gym_checkins WHERE check_in_time BETWEEN 0 AND 2359 AND check_in_time % 100 < 60
                  AND check_out_time BETWEEN 0 AND 2359 AND check_out_time % 100 < 60),
present AS (SELECT DISTINCT m, d, unnest(range(s, e)) AS minute FROM visits WHERE s < e),
met AS (SELECT o.m, count(DISTINCT d) AS days, count(*) AS minutes, min(d) AS first_date, max(d) AS last_date
        FROM present o JOIN present p USING (d, minute) WHERE p.m = '000000' AND o.m <> '000000' GROUP BY o.m)
SELECT met.m AS membership_id, person_id, name, membership_status, days AS days_together, minutes AS minutes_together, first_date, last_date
FROM met LEFT JOIN gym_members g ON g.id = met.m
