-- uses: curated_rows
SELECT order_id, shop_id, created_at, batch_id,
    CASE
        WHEN shop_id = 999 THEN 'INVALID_SHOP_ID'
        WHEN created_at < TIMESTAMP '2024-01-01 11:00:00' THEN 'LATE_ARRIVAL'
        ELSE 'OTHER_ERROR'
    END AS rejection_reason
FROM (FROM orders_cleansed EXCEPT ALL FROM curated_rows)
