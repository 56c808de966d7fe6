-- uses: consolidated_orders
SELECT * EXCLUDE (message_count),
    CASE
        WHEN is_swapped THEN 'INVALID_SHOP_ID'
        WHEN created_at < first_seen_at - INTERVAL 1 HOUR THEN 'LATE_ARRIVAL'
    END AS rejection_reason,
    if(rejection_reason IS NULL, 'silver', 'quarantine') AS layer
FROM consolidated_orders
