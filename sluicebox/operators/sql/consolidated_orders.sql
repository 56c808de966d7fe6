-- uses: order_images
SELECT order_id, shop_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    coalesce(shop_id = 999, false) AS is_swapped, max(score) AS final_status_score, max(customer_id) AS cust_id,
    max(total_price) AS total_price, max(paid_amount) AS paid_amount, max(stock_quantity) AS stock_quantity,
    max(created_at) AS created_at, min(msg_timestamp) AS first_seen_at, count(*) AS message_count
FROM order_images
WHERE created_at IS NOT NULL
GROUP BY order_id, shop_id, window_start
