SELECT f.staff_id, s.store_name, f.first_name || ' ' || f.last_name AS manager_name, f.hire_date
FROM staff f LEFT JOIN shops s USING (store_id) WHERE lower(trim(f.title)) = 'manager'
