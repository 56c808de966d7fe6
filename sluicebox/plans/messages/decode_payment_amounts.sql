-- uses: changes
SELECT row_key AS payment_id, lsn, order_id, amount,
    CASE WHEN (image ->> 'amount') IS NULL THEN 'MISSING' WHEN amount IS NULL THEN 'INVALID' ELSE 'OK' END
        AS amount_state
FROM changes
WHERE topic = 'cdc.public.payments' AND op <> 'd'
