WITH x AS (SELECT * FROM store_extract QUALIFY row_number() OVER (PARTITION BY row_id) = 1),
p AS (SELECT *,
        CASE WHEN regexp_full_match(trim(order_date), '[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}') THEN coalesce(try_strptime(trim(order_date), '%d/%m/%Y'), try_strptime(trim(order_date), '%d-%m-%Y'))::DATE END AS od,
        CASE WHEN regexp_full_match(trim(ship_date), '[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}') THEN coalesce(try_strptime(trim(ship_date), '%d/%m/%Y'), try_strptime(trim(ship_date), '%d-%m-%Y'))::DATE END AS sd
      FROM x)
SELECT row_id, order_ref, product_ref, customer_ref, od AS order_date, sd AS ship_date, ship_mode, sales, quantity, discount, profit
FROM p WHERE od IS NOT NULL
