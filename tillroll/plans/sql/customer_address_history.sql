WITH dated AS (SELECT DISTINCT customer_ref, row_id, city, state, region, CASE WHEN regexp_full_match(trim(order_date), '[0-9]{1,2}(/[0-9]{1,2}/|-[0-9]{1,2}-)[0-9]{4}') THEN CAST(try_strptime(replace(trim(order_date), '-', '/'), '%d/%m/%Y') AS DATE) END AS day FROM store_extract),
days AS (SELECT * FROM dated WHERE day IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY customer_ref, day ORDER BY row_id DESC) = 1),
runs AS (SELECT *, (city, state, region) IS DISTINCT FROM lag((city, state, region)) OVER (PARTITION BY customer_ref ORDER BY day) AS moved FROM days)
SELECT customer_ref, day AS valid_from, lead(day) OVER (PARTITION BY customer_ref ORDER BY day) AS valid_to, city, state, region
FROM runs WHERE moved
