SELECT shop_orders.*, lines, units, total_price, paid_amount, successes IS NOT NULL AS is_paid
FROM shop_orders
LEFT JOIN (
    SELECT order_id, count(*) AS lines, sum(quantity) AS units, sum(quantity * price)::DECIMAL(18, 2) AS total_price
    FROM order_items
    GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS successes, sum(amount)::DECIMAL(18, 2) AS paid_amount
    FROM payments
    WHERE status = 'SUCCESS'
    GROUP BY order_id
) USING (order_id)
