WITH o AS (SELECT order_ref, min(CASE WHEN regexp_full_match(trim(order_date), '[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}') THEN coalesce(try_strptime(trim(order_date), '%d/%m/%Y'), try_strptime(trim(order_date), '%d-%m-%Y'))::DATE END) AS od, min(CASE WHEN regexp_full_match(trim(ship_date), '[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}') THEN coalesce(try_strptime(trim(ship_date), '%d/%m/%Y'), try_strptime(trim(ship_date), '%d-%m-%Y'))::DATE END) AS sd FROM store_extract GROUP BY order_ref),
d AS (SELECT date_diff('day', od, sd) AS delay FROM o WHERE od IS NOT NULL AND sd IS NOT NULL)
SELECT count(*) FILTER (WHERE delay > 3) AS late_shipments FROM d
