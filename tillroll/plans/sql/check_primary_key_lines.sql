SELECT order_id, line_no, count(*) AS n_rows FROM order_lines
WHERE order_id IS NOT NULL AND line_no IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL
SELECT order_id, line_no, count(*) FROM order_lines WHERE order_id IS NULL OR line_no IS NULL GROUP BY ALL
