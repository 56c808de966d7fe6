-- uses: consolidated_orders
SELECT order_id, shop_id, window_start, total_price, paid_amount, stock_quantity, created_at,
    CASE
        WHEN created_at < TIMESTAMP '2024-01-01 11:50:00' THEN 'LATE_ARRIVAL'
        WHEN paid_amount IS NULL THEN 'ZOMBIE_ORDER'
        WHEN stock_quantity < 0 THEN 'OVERSELLING'
        WHEN paid_amount < total_price THEN 'PRICE_HIJACK'
        WHEN is_swapped THEN 'SWAPPED_SHOP'
    END AS rejection_reason,
    if(rejection_reason IS NULL, 'silver', 'quarantine') AS layer
FROM consolidated_orders
