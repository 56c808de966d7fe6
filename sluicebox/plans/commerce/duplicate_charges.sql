SELECT payment_id, order_id, amount, first(payment_id) OVER charges AS original_payment_id,
    epoch_us(created_at) - epoch_us(first(created_at) OVER charges) AS gap_micros
FROM payments
WHERE status = 'SUCCESS' AND order_id IS NOT NULL AND amount IS NOT NULL AND created_at IS NOT NULL
WINDOW charges AS (PARTITION BY order_id, amount ORDER BY created_at, payment_id)
QUALIFY row_number() OVER charges > 1
