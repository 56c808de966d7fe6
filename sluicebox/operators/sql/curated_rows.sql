SELECT *
FROM orders_cleansed
WHERE shop_id <> 999 AND created_at BETWEEN TIMESTAMP '2024-01-01 11:00:00' AND TIMESTAMP '2024-01-01 12:00:00'
