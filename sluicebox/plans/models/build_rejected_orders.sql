SELECT *, if(shop_id = 999, 'INVALID_SHOP_ID', 'LATE_ARRIVAL') AS rejection_reason
FROM orders_cleansed
WHERE shop_id = 999 OR created_at < TIMESTAMP '2024-01-01 11:00:00'
