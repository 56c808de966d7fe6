-- uses: consolidated_orders
SELECT order_id, shop_id, window_start, final_status_score, message_count,
    if(is_swapped OR created_at < TIMESTAMP '2024-01-01 11:00:00', 'quarantine', 'silver') AS layer, 1::BIGINT AS copies
FROM consolidated_orders
