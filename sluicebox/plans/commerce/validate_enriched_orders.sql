-- uses: order_amounts, running_stock
SELECT order_id,
    nullif(concat_ws(',',
        if(created_at < TIMESTAMP '2024-01-01 09:50:00', 'LATE_ARRIVAL', NULL),
        if(paid_amount IS NULL, 'ZOMBIE_ORDER', NULL),
        if(scarcest < 0, 'OVERSELLING', NULL),
        if(paid_amount < total_price, 'PRICE_HIJACK', NULL),
        if(shop_id = 999, 'SWAPPED_SHOP', NULL)
    ), '') AS reasons,
    string_split(reasons, ',')[1] AS rejection_reason,
    if(reasons IS NULL, 'silver', 'quarantine') AS layer
FROM order_amounts
LEFT JOIN (SELECT order_id, min(stock_left) AS scarcest FROM running_stock GROUP BY ALL) USING (order_id)
