WITH x AS (SELECT *, CASE WHEN regexp_full_match(trim(order_date), '[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}') THEN coalesce(try_strptime(trim(order_date), '%d/%m/%Y'), try_strptime(trim(order_date), '%d-%m-%Y'))::DATE END AS day FROM (SELECT * FROM store_extract QUALIFY row_number() OVER (PARTITION BY row_id) = 1)), dl AS (SELECT * FROM x WHERE day IS NOT NULL)
SELECT strftime(day, '%m') AS period, CAST(round(sum(CAST(sales AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_sales
FROM dl GROUP BY 1 ORDER BY sum(CAST(sales AS DECIMAL(38,10))) DESC, period LIMIT 1
