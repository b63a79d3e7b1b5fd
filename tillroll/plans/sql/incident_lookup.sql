SELECT DISTINCT report_id, incident_date, incident_type, description, city FROM incident_reports
WHERE incident_date = 20230314 AND lower(trim(city)) = 'cedar sound'
