SELECT order_id, customer_id, created_at, lag(order_id) OVER placed AS previous_order_id,
    epoch_us(created_at) - epoch_us(lag(created_at) OVER placed) AS gap_micros
FROM shop_orders
WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
WINDOW placed AS (PARTITION BY customer_id ORDER BY created_at, order_id)
QUALIFY gap_micros <= 1000000
