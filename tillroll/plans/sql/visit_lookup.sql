SELECT DISTINCT * FROM gym_checkins WHERE check_in_date = 20230314
