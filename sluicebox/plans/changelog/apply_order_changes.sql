-- uses: order_changes
SELECT order_id, customer_id, shop_id, status, created_at, updated_at, lsn
FROM order_changes
WHERE decides AND op <> 'd'
