SELECT *, 'current' AS origin FROM shop_orders
UNION ALL
SELECT order_id, customer_id, 1, status, created_at, TIMESTAMP '2024-01-01 12:00:00', 'legacy'
FROM legacy_orders ANTI JOIN shop_orders USING (order_id)
