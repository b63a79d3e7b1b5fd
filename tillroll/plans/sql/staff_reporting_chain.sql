WITH RECURSIVE s AS (SELECT DISTINCT staff_id, manager_id FROM staff),
walk(staff_id, cur, depth, path) AS (
    SELECT staff_id, staff_id, 0, [staff_id] FROM s
    UNION ALL
    SELECT w.staff_id, m.staff_id, w.depth + 1, list_append(w.path, m.staff_id)
    FROM walk w JOIN s me ON me.staff_id = w.cur JOIN s m ON m.staff_id = me.manager_id
    WHERE NOT list_contains(w.path, m.staff_id)
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY depth DESC) = 1),
ended AS (
    SELECT l.staff_id, l.cur, l.depth,
           (me.manager_id IS NULL OR me.manager_id NOT IN (SELECT staff_id FROM s)) AS at_top
    FROM last l JOIN s me ON me.staff_id = l.cur
)
SELECT staff_id, CASE WHEN at_top THEN cur END AS top_id, CASE WHEN at_top THEN depth END AS depth FROM ended
