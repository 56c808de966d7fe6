-- uses: order_changes, live_items, live_payments
SELECT order_id, total_price AS claimed_total, actual_total, paid_amount AS claimed_paid, actual_paid,
    claimed_total IS DISTINCT FROM actual_total AS total_differs,
    claimed_paid IS DISTINCT FROM actual_paid AS paid_differs
FROM order_changes
LEFT JOIN (SELECT order_id, sum(quantity * price)::DECIMAL(18, 2) AS actual_total FROM live_items GROUP BY ALL)
    USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(amount)::DECIMAL(18, 2) AS actual_paid FROM live_payments WHERE status = 'SUCCESS' GROUP BY ALL
) USING (order_id)
WHERE decides AND op <> 'd' AND total_price IS NOT NULL AND (total_differs OR paid_differs)
