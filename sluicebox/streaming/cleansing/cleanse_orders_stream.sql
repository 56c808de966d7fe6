-- uses: consolidated_orders
SELECT * EXCLUDE (first_seen_at, message_count),
    CASE
        WHEN is_swapped THEN 'INVALID_SHOP_ID'
        WHEN created_at < TIMESTAMP '2024-01-01 11:00:00' THEN 'LATE_ARRIVAL'
    END AS rejection_reason,
    if(rejection_reason IS NULL, 'silver', 'quarantine') AS layer
FROM consolidated_orders
