-- uses: order_changes
WITH sums AS (
    SELECT order_id,
        sum(quantity * coalesce(price, unit_price)) FILTER (topic = 'cdc.public.order_items') AS worth,
        sum(amount) FILTER (topic = 'cdc.public.payments' AND status = 'SUCCESS') AS paid
    FROM changes
    WHERE decides AND op <> 'd'
    GROUP BY order_id
    HAVING bool_or(topic = 'cdc.public.orders')
)
SELECT order_id, worth::DECIMAL(18, 2) AS total_price, paid::DECIMAL(18, 2) AS paid_amount,
    CASE
        WHEN paid IS NULL THEN 'UNPAID'
        WHEN worth IS NULL THEN 'NO_TOTAL'
        WHEN paid < worth THEN 'UNDERPAID'
        WHEN paid > worth THEN 'OVERPAID'
        ELSE 'SETTLED'
    END AS verdict
FROM sums
WHERE order_id IN (SELECT order_id FROM order_changes WHERE op = 'c')
