SELECT order_id, shop_id, batch_id,
    coalesce(created_at < TIMESTAMP '2024-01-01 11:50:00', false) AS late_arrival,
    paid_amount IS NULL AS zombie_order,
    coalesce(stock_quantity < 0, false) AS overselling,
    coalesce(paid_amount < total_price, false) AS price_hijack,
    coalesce(shop_id = 999, false) AS swapped_shop,
    ['LATE_ARRIVAL', 'ZOMBIE_ORDER', 'OVERSELLING', 'PRICE_HIJACK', 'SWAPPED_SHOP'][
        list_position([late_arrival, zombie_order, overselling, price_hijack, swapped_shop], true)
    ] AS rejection_reason
FROM orders_cleansed
