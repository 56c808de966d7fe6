SELECT order_id, shop_id, window_start, batch_id, max(cust_id) AS cust_id, max(total_price) AS total_price,
    max(paid_amount) AS paid_amount, max(stock_quantity) AS stock_quantity,
    max(final_status_score) AS final_status_score, max(created_at) AS created_at, count(*) OVER batches AS versions
FROM orders_cleansed
GROUP BY order_id, shop_id, window_start, batch_id
WINDOW batches AS (PARTITION BY order_id, shop_id, window_start)
QUALIFY batch_id = max(batch_id) OVER batches
