SELECT k.store_id, k.product_id, s.store_name, p.product_name, k.quantity AS on_hand
FROM stock_levels k LEFT JOIN shops s USING (store_id) LEFT JOIN products p USING (product_id)
WHERE k.quantity < 12
