WITH x AS (SELECT DISTINCT row_id, customer_ref, product_ref FROM store_extract),
c AS (SELECT customer_ref, row_number() OVER (ORDER BY customer_ref COLLATE "C") AS customer_key FROM (SELECT DISTINCT customer_ref FROM x)),
p AS (SELECT product_ref, row_number() OVER (ORDER BY product_ref COLLATE "C") AS product_key FROM (SELECT DISTINCT product_ref FROM x))
SELECT x.row_id, c.customer_key, p.product_key FROM x JOIN c USING (customer_ref) JOIN p USING (product_ref)
