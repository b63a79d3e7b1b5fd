SELECT DISTINCT * FROM store_extract
