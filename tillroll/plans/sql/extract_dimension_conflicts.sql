WITH v AS (SELECT customer_ref, count(*) AS n_versions FROM (
             SELECT DISTINCT customer_ref, customer_name, segment, city, state, postal_code, region FROM store_extract)
           GROUP BY customer_ref),
r AS (SELECT customer_ref, count(DISTINCT row_id) AS n_rows FROM store_extract GROUP BY customer_ref)
SELECT v.customer_ref, v.n_versions, r.n_rows FROM v JOIN r USING (customer_ref) WHERE v.n_versions > 1
