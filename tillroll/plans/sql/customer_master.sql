WITH RECURSIVE keyed AS (
    SELECT DISTINCT customer_id AS id, nullif(lower(trim(email)), '') AS email,
           nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
           nullif(lower(trim(last_name)), '') AS name
    FROM customers
),
links AS (
    SELECT a.id AS a, b.id AS b FROM keyed a JOIN keyed b ON a.email = b.email
    UNION
    SELECT a.id, b.id FROM keyed a JOIN keyed b ON a.phone = b.phone AND a.name = b.name
),
reached(id, other) AS (
    SELECT id, id FROM keyed
    UNION
    SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other
),
masters AS (SELECT id, min(other) AS master_id FROM reached GROUP BY id)
SELECT id AS customer_id, master_id, count(*) OVER (PARTITION BY master_id) AS n_accounts FROM masters
