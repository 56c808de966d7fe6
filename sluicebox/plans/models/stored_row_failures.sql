-- uses: curated_rows
SELECT check_name, order_id, shop_id, total_price, paid_amount, stock_quantity, created_at
FROM (
    SELECT 'not_null_order_id' AS check_name, * FROM curated_rows WHERE order_id IS NULL
    UNION ALL
    SELECT 'no_late_arrival', * FROM curated_rows WHERE created_at < TIMESTAMP '2024-01-01 11:55:00'
    UNION ALL
    SELECT 'no_overselling', * FROM curated_rows WHERE stock_quantity < 0
    UNION ALL
    SELECT 'no_price_hijack', * FROM curated_rows WHERE total_price > 1 AND paid_amount = 1
)
