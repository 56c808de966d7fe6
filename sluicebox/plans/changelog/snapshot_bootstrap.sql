-- uses: order_changes
SELECT 'snapshot' AS origin, order_id, 0::BIGINT AS lsn, 'r' AS op, customer_id, shop_id, status, created_at, updated_at
FROM shop_orders
UNION ALL
SELECT 'log', order_id, lsn, op, customer_id, shop_id, status, created_at, updated_at
FROM order_changes
WHERE commit_ms IS NULL OR commit_ms >= epoch_ms(TIMESTAMP '2024-01-01 10:00:00')
