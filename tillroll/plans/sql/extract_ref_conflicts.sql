WITH lines AS (SELECT DISTINCT * FROM store_extract),
dated AS (
    SELECT * REPLACE (
        CAST(coalesce(try_strptime(order_date, '%d/%m/%Y'), try_strptime(order_date, '%d-%m-%Y')) AS DATE) AS order_date,
        CAST(coalesce(try_strptime(ship_date, '%d/%m/%Y'), try_strptime(ship_date, '%d-%m-%Y')) AS DATE) AS ship_date
    ) FROM lines
),
v AS (
    SELECT 'customer' AS kind, customer_ref AS ref, unnest(['customer_name', 'segment', 'city', 'state', 'postal_code', 'region']) AS attribute,
           unnest([customer_name, segment, city, state, postal_code, region]) AS value FROM dated
    UNION ALL
    SELECT 'product', product_ref, unnest(['category', 'sub_category', 'product_name']), unnest([category, sub_category, product_name]) FROM dated
    UNION ALL
    SELECT 'order', order_ref, unnest(['order_date', 'ship_date', 'ship_mode', 'customer_ref']),
           unnest([CAST(order_date AS VARCHAR), CAST(ship_date AS VARCHAR), ship_mode, customer_ref]) FROM dated
)
SELECT kind, ref, attribute, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values, count(*) AS n_rows
FROM v GROUP BY 1, 2, 3 HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1
