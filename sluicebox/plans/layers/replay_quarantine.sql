WITH quarantined AS (
    SELECT order_id, shop_id, max(created_at) AS created_at
    FROM orders_cleansed
    WHERE order_id IS NOT NULL
    GROUP BY ALL
    HAVING shop_id = 999 OR max(created_at) < TIMESTAMP '2024-01-01 11:00:00'
),
known AS (
    SELECT order_id, min(batch_time) AS landed_at,
        first(shop_id ORDER BY batch_id DESC, shop_id)
            FILTER (shop_id <> 999 AND shop_id IN (SELECT shop_id FROM shops)) AS real_shop
    FROM orders_cleansed
    GROUP BY order_id
)
SELECT order_id, shop_id, created_at, if(shop_id = 999, 'INVALID_SHOP_ID', 'LATE_ARRIVAL') AS rejection_reason,
    if(shop_id = 999, real_shop, NULL) AS repaired_shop_id,
    CASE
        WHEN shop_id = 999 AND real_shop IS NULL THEN 'NO_VALID_SHOP'
        WHEN created_at < landed_at - INTERVAL 1 HOUR THEN 'STILL_LATE'
        ELSE 'RELEASED'
    END AS outcome
FROM quarantined JOIN known USING (order_id)
