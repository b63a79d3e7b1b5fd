WITH v AS (SELECT DISTINCT * FROM gym_checkins),
d AS (SELECT *, try_strptime(CAST(check_in_date AS VARCHAR), '%Y%m%d') AS day FROM v
      WHERE check_in_date BETWEEN 10000101 AND 99991231),
x AS (
    SELECT v.*,
      CASE WHEN v.check_in_time >= 0 AND v.check_in_time // 100 <= 23 AND v.check_in_time % 100 <= 59 AND d.day IS NOT NULL
           THEN d.day + to_minutes(CAST((v.check_in_time // 100) * 60 + v.check_in_time % 100 AS BIGINT)) END AS check_in_at,
      CASE WHEN v.check_out_time >= 0 AND v.check_out_time // 100 <= 23 AND v.check_out_time % 100 <= 59 AND d.day IS NOT NULL
           THEN d.day + to_minutes(CAST((v.check_out_time // 100) * 60 + v.check_out_time % 100 AS BIGINT)) END AS check_out_at
    FROM v LEFT JOIN d ON d.membership_id = v.membership_id AND d.check_in_date = v.check_in_date
      AND d.check_in_time = v.check_in_time AND d.check_out_time IS NOT DISTINCT FROM v.check_out_time
)
SELECT membership_id, check_in_date, check_in_time, check_out_time, CAST(check_in_at AS TIMESTAMP) AS check_in_at,
       CAST(check_out_at AS TIMESTAMP) AS check_out_at,
       CAST(date_sub('minute', check_in_at, check_out_at) AS BIGINT) AS duration_minutes
FROM x
