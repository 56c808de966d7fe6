-- The silver log under both rule sets, each row by the clock of its batch.
SELECT *,
    CASE
        WHEN shop_id = 999 THEN 'INVALID_SHOP_ID'
        WHEN created_at < batch_time - INTERVAL 1 HOUR THEN 'LATE_ARRIVAL'
    END AS core_reason,
    CASE
        WHEN created_at < batch_time - INTERVAL 10 MINUTE THEN 'LATE_ARRIVAL'
        WHEN paid_amount IS NULL THEN 'ZOMBIE_ORDER'
        WHEN stock_quantity < 0 THEN 'OVERSELLING'
        WHEN paid_amount < total_price THEN 'PRICE_HIJACK'
        WHEN shop_id = 999 THEN 'SWAPPED_SHOP'
    END AS extended_reason
FROM orders_cleansed
