-- uses: order_changes, live_items, live_payments
SELECT table_name, row_id, order_id, lsn AS delete_lsn
FROM (
    SELECT 'order_items' AS table_name, order_item_id AS row_id, order_id FROM live_items
    UNION ALL
    SELECT 'payments', payment_id, order_id FROM live_payments
)
JOIN order_changes USING (order_id)
WHERE decides AND op = 'd'
