SELECT * FROM people WHERE strpos(lower(name), 'ren') > 0
