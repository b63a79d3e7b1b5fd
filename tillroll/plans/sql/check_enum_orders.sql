SELECT DISTINCT order_id, updated_at, 'status' AS column_name, status AS value FROM shop_orders
WHERE status IS NOT NULL AND status NOT IN ('paid', 'refunded', 'void')
UNION
SELECT DISTINCT order_id, updated_at, 'payment_method', payment_method FROM shop_orders
WHERE payment_method IS NOT NULL AND payment_method NOT IN ('cash', 'card', 'app')
