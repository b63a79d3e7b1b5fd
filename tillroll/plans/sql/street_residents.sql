-- ordered
SELECT * FROM people WHERE lower(trim(address_street_name)) = 'kestrel ln' ORDER BY address_number DESC, id
