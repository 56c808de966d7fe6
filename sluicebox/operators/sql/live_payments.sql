-- uses: changes
SELECT row_key AS payment_id, order_id, payment_method, amount, status, created_at, lsn
FROM changes
WHERE topic = 'cdc.public.payments' AND decides AND op <> 'd'
UNION ALL
SELECT payment_id, order_id, payment_method, amount, status, created_at, NULL
FROM payments
WHERE payment_id NOT IN (SELECT row_key FROM changes WHERE topic = 'cdc.public.payments')
