-- uses: order_changes
WITH committed AS (FROM order_changes WHERE commit_ms <= epoch_ms(TIMESTAMP '2024-01-01 11:00:00'))
SELECT order_id, customer_id, shop_id, status, created_at, updated_at, lsn
FROM committed
QUALIFY lsn = max(lsn) OVER (PARTITION BY order_id) AND op <> 'd'
UNION ALL
SELECT *, NULL FROM shop_orders ANTI JOIN committed USING (order_id)
