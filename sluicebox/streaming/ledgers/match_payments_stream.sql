-- uses: order_changes
SELECT o.order_id, o.lsn AS order_lsn, o.created_at, p.row_key AS payment_id, p.lsn AS payment_lsn,
    p.created_at AS paid_at, p.amount, if(p.row_key IS NULL, 'UNPAID', 'PAID') AS outcome
FROM order_changes o
LEFT JOIN (FROM changes WHERE topic = 'cdc.public.payments' AND op <> 'd' AND status = 'SUCCESS') p
    ON p.order_id = o.order_id AND p.created_at BETWEEN o.created_at AND o.created_at + INTERVAL 10 MINUTE
WHERE o.op = 'c' AND o.created_at IS NOT NULL
